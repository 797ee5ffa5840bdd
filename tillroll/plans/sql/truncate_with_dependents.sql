WITH given(table_name, n, last_id) AS (
    SELECT 'stores', count(*), max(store_id) FROM stores
    UNION ALL SELECT 'customers', count(*), max(customer_id) FROM customers
    UNION ALL SELECT 'ingredients', count(*), max(ingredient_id) FROM ingredients
    UNION ALL SELECT 'menu_items', count(*), max(item_id) FROM menu_items
    UNION ALL SELECT 'menu_item_ingredients', count(*), NULL FROM menu_item_ingredients
    UNION ALL SELECT 'orders', count(*), max(order_id) FROM store_orders
    UNION ALL SELECT 'order_items', count(*), max(order_item_id) FROM order_items
)
SELECT table_name, n AS rows_before, if(emptied, 0, n) AS rows_after,
       CASE WHEN emptied THEN 1 WHEN table_name <> 'menu_item_ingredients'
            THEN coalesce(last_id, 0) + 1 END AS next_id
FROM (SELECT *, table_name IN ('customers', 'orders', 'order_items') AS emptied FROM given)
