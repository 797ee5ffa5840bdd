SELECT item_id, name, units::BIGINT AS total_quantity_sold
FROM (SELECT item_id, sum(quantity) AS units FROM order_items GROUP BY ALL)
JOIN menu_items USING (item_id)
ORDER BY total_quantity_sold DESC, item_id
LIMIT 1
