SELECT store_id, order_timestamp::DATE AS order_date, ingredient_id,
       sum(quantity * quantity_required::DECIMAL(20, 2))::DECIMAL(30, 2) AS quantity_used,
       count(*) AS line_count
FROM order_items JOIN store_orders USING (order_id) JOIN menu_item_ingredients USING (item_id)
GROUP BY ALL
