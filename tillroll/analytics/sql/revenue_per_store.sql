SELECT store_id, city, address, revenue::DECIMAL(20, 2) AS total_revenue
FROM (SELECT store_id, sum(total_amount) AS revenue FROM store_orders GROUP BY ALL)
JOIN stores USING (store_id)
ORDER BY total_revenue DESC, store_id
