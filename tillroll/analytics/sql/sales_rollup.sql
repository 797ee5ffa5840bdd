SELECT CASE grouping(city, store_id, category)
           WHEN 0 THEN 'store_category' WHEN 1 THEN 'store' WHEN 3 THEN 'city'
           WHEN 6 THEN 'category' ELSE 'all' END AS level_name,
       city, store_id, category, sum(quantity)::BIGINT AS units,
       sum(quantity * unit_price::DECIMAL(20, 2))::DECIMAL(30, 2) AS revenue,
       count(DISTINCT order_id) AS order_count
FROM order_items
JOIN store_orders USING (order_id) JOIN stores USING (store_id) JOIN menu_items USING (item_id)
GROUP BY GROUPING SETS ((city, store_id, category), (city, store_id), (city), (category), ())
HAVING count(*) > 0
