SELECT ingredient_id, date_trunc('month', order_timestamp)::DATE AS order_month,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_id) FILTER (customer_id IS NULL) AS anonymous_orders,
       count(DISTINCT customer_id) AS customer_count, count(DISTINCT store_id) AS store_count
FROM order_items JOIN store_orders USING (order_id) JOIN menu_item_ingredients USING (item_id)
WHERE quantity > 0
GROUP BY ALL
