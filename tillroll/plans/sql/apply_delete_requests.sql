WITH asked(kind, request_id, id, blocked) AS (
    SELECT 'store', request_id, store_id, store_id IN (SELECT store_id FROM store_orders)
    FROM change_requests SEMI JOIN stores USING (store_id) WHERE request_type = 'delete_store'
    UNION ALL
    SELECT 'item', request_id, item_id, item_id IN (SELECT item_id FROM order_items)
    FROM change_requests SEMI JOIN menu_items USING (item_id) WHERE request_type = 'delete_item'
    UNION ALL
    SELECT 'ingredient', request_id, ingredient_id,
           ingredient_id IN (SELECT ingredient_id FROM menu_item_ingredients)
    FROM change_requests SEMI JOIN ingredients USING (ingredient_id)
    WHERE request_type = 'delete_ingredient'
    UNION ALL
    SELECT 'customer', request_id, customer_id, false
    FROM change_requests SEMI JOIN customers USING (customer_id)
    WHERE request_type = 'delete_customer'
    UNION ALL
    SELECT 'order', request_id, order_id, false
    FROM change_requests SEMI JOIN store_orders USING (order_id) WHERE request_type = 'delete_order'
), gone AS (
    SELECT kind, id FROM asked QUALIFY NOT bool_or(blocked) OVER (PARTITION BY kind, request_id)
), counted(table_name, rows_before, rows_deleted, rows_updated) AS (
    SELECT 'stores', count(*),
           count(*) FILTER (store_id IN (SELECT id FROM gone WHERE kind = 'store')), 0
    FROM stores
    UNION ALL
    SELECT 'customers', count(*),
           count(*) FILTER (customer_id IN (SELECT id FROM gone WHERE kind = 'customer')), 0
    FROM customers
    UNION ALL
    SELECT 'ingredients', count(*),
           count(*) FILTER (ingredient_id IN (SELECT id FROM gone WHERE kind = 'ingredient')), 0
    FROM ingredients
    UNION ALL
    SELECT 'menu_items', count(*),
           count(*) FILTER (item_id IN (SELECT id FROM gone WHERE kind = 'item')), 0
    FROM menu_items
    UNION ALL
    SELECT 'menu_item_ingredients', count(*),
           count(*) FILTER (item_id IN (SELECT id FROM gone WHERE kind = 'item')), 0
    FROM menu_item_ingredients
    UNION ALL
    SELECT 'orders', count(*),
           count(*) FILTER (order_id IN (SELECT id FROM gone WHERE kind = 'order')),
           count(*) FILTER (order_id NOT IN (SELECT id FROM gone WHERE kind = 'order')
                            AND customer_id IN (SELECT id FROM gone WHERE kind = 'customer'))
    FROM store_orders
    UNION ALL
    SELECT 'order_items', count(*),
           count(*) FILTER (order_id IN (SELECT id FROM gone WHERE kind = 'order')), 0
    FROM order_items
)
SELECT *, rows_before - rows_deleted AS rows_after FROM counted
