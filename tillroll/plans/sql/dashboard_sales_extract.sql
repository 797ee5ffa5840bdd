SELECT order_item_id, order_id, order_timestamp, store_id, city, customer_id,
       first_name || ' ' || last_name AS customer_name, item_id, name AS item_name, category,
       quantity, (quantity * unit_price::DECIMAL(20, 2))::DECIMAL(20, 2) AS line_amount
FROM order_items JOIN store_orders USING (order_id)
LEFT JOIN stores USING (store_id)
LEFT JOIN customers USING (customer_id)
LEFT JOIN menu_items USING (item_id)
