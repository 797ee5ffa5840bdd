SELECT order_item_id AS old_order_item_id,
       row_number() OVER (ORDER BY l.order_item_id) AS order_item_id,
       o.new_id AS order_id, c.new_id AS customer_id, item_id, quantity, unit_price
FROM order_items l
JOIN (SELECT *, row_number() OVER (ORDER BY order_id) AS new_id FROM store_orders) o
     USING (order_id)
LEFT JOIN (SELECT *, row_number() OVER (ORDER BY customer_id) AS new_id FROM customers) c
USING (customer_id)
