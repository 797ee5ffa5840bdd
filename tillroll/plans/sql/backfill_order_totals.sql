SELECT order_id, customer_id, store_id, order_timestamp,
       coalesce(line_total, o.total_amount) AS total_amount,
       coalesce(line_total <> o.total_amount, false) AS changed
FROM store_orders o
LEFT JOIN (
    SELECT order_id,
           try_cast(sum(quantity * unit_price::DECIMAL(20, 2)) AS DECIMAL(10, 2)) AS line_total
    FROM order_items GROUP BY ALL
) USING (order_id)
