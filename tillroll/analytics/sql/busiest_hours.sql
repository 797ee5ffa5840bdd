SELECT hour(order_timestamp)::INT AS hour_of_day, count(*) AS number_of_orders
FROM store_orders
GROUP BY ALL
ORDER BY number_of_orders DESC, hour_of_day
