WITH deleted AS (
    SELECT order_id FROM change_requests SEMI JOIN store_orders USING (order_id)
    WHERE request_type = 'delete_order'
)
SELECT order_id, order_item_id, item_id, quantity, unit_price, total_amount
FROM order_items FULL JOIN store_orders USING (order_id)
WHERE order_id NOT IN (SELECT order_id FROM deleted)
