SELECT order_id, total_amount AS stored_total, line_total,
       (total_amount - line_total)::DECIMAL(30, 2) AS difference,
       CASE WHEN line_total IS NULL THEN 'no_lines' WHEN total_amount = 0 THEN 'placeholder'
            ELSE 'mismatch' END AS finding
FROM store_orders
LEFT JOIN (SELECT order_id, sum(quantity * unit_price::DECIMAL(20, 2))::DECIMAL(30, 2) AS line_total
           FROM order_items GROUP BY ALL) USING (order_id)
WHERE total_amount IS DISTINCT FROM line_total
