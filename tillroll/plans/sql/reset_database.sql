SELECT table_name, rows_before, 0::BIGINT AS rows_after, column_count, next_id::BIGINT AS next_id
FROM (
    SELECT 'stores', count(*), 5, 1 FROM stores
    UNION ALL SELECT 'customers', count(*), 6, 1 FROM customers
    UNION ALL SELECT 'ingredients', count(*), 4, 1 FROM ingredients
    UNION ALL SELECT 'menu_items', count(*), 5, 1 FROM menu_items
    UNION ALL SELECT 'menu_item_ingredients', count(*), 3, NULL FROM menu_item_ingredients
    UNION ALL SELECT 'orders', count(*), 5, 1 FROM store_orders
    UNION ALL SELECT 'order_items', count(*), 5, 1 FROM order_items
) AS given(table_name, rows_before, column_count, next_id)
