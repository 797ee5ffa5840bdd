WITH lost(table_name, column_name, missing_id) AS (
    SELECT 'menu_item_ingredients', 'item_id', item_id
    FROM menu_item_ingredients ANTI JOIN menu_items USING (item_id)
    UNION ALL SELECT 'menu_item_ingredients', 'ingredient_id', ingredient_id
    FROM menu_item_ingredients ANTI JOIN ingredients USING (ingredient_id)
    UNION ALL SELECT 'store_orders', 'customer_id', customer_id
    FROM store_orders ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT 'store_orders', 'store_id', store_id
    FROM store_orders ANTI JOIN stores USING (store_id)
    UNION ALL SELECT 'order_items', 'order_id', order_id
    FROM order_items ANTI JOIN store_orders USING (order_id)
    UNION ALL SELECT 'order_items', 'item_id', item_id
    FROM order_items ANTI JOIN menu_items USING (item_id)
    UNION ALL SELECT 'new_orders', 'customer_id', customer_id
    FROM (SELECT DISTINCT * FROM new_orders) ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT 'new_orders', 'store_id', store_id
    FROM (SELECT DISTINCT * FROM new_orders) ANTI JOIN stores USING (store_id)
    UNION ALL SELECT 'new_order_items', 'ticket_id', ticket_id
    FROM (SELECT DISTINCT * FROM new_order_items) ANTI JOIN new_orders USING (ticket_id)
    UNION ALL SELECT 'new_order_items', 'item_id', item_id
    FROM (SELECT DISTINCT * FROM new_order_items) ANTI JOIN menu_items USING (item_id)
)
SELECT *, count(*) AS n_rows FROM lost WHERE missing_id IS NOT NULL GROUP BY ALL
