SELECT store_orders.*, coalesce(entries, []) AS receipt_lines
FROM store_orders
LEFT JOIN (
    SELECT order_id,
           list({order_item_id: order_item_id, item_name: name, quantity: quantity,
                 unit_price: unit_price}
                ORDER BY order_item_id) AS entries
    FROM order_items LEFT JOIN menu_items USING (item_id) GROUP BY order_id
) USING (order_id)
