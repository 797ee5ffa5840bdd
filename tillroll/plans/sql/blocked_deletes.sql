WITH asked(table_name, blocked_id, request_id) AS (
    SELECT 'stores', store_id, request_id
    FROM change_requests SEMI JOIN stores USING (store_id) WHERE request_type = 'delete_store'
    UNION
    SELECT 'menu_items', item_id, request_id
    FROM change_requests SEMI JOIN menu_items USING (item_id) WHERE request_type = 'delete_item'
    UNION
    SELECT 'ingredients', ingredient_id, request_id
    FROM change_requests SEMI JOIN ingredients USING (ingredient_id)
    WHERE request_type = 'delete_ingredient'
), held(table_name, blocked_id, child_rows) AS (
    SELECT 'stores', store_id, count(*) FROM store_orders GROUP BY store_id
    UNION ALL SELECT 'menu_items', item_id, count(*) FROM order_items GROUP BY item_id
    UNION ALL
    SELECT 'ingredients', ingredient_id, count(*) FROM menu_item_ingredients GROUP BY ingredient_id
)
SELECT table_name, blocked_id, child_rows, count(*) AS request_count
FROM asked JOIN held USING (table_name, blocked_id)
GROUP BY ALL
