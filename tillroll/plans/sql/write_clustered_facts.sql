SELECT store_id, date_trunc('month', order_timestamp)::DATE AS order_month, count(*) AS order_count,
       sum(total_amount)::DECIMAL(20, 2) AS revenue, coalesce(sum(n), 0)::BIGINT AS line_count,
       coalesce(sum(sold), 0)::BIGINT AS units
FROM store_orders
LEFT JOIN (SELECT order_id, count(*) AS n, sum(quantity) AS sold FROM order_items GROUP BY ALL)
USING (order_id)
GROUP BY ALL
