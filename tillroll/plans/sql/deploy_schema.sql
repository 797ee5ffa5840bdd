SELECT replace(table_name, 'store_orders', 'orders') AS table_name, column_name,
       ordinal_position::INT AS column_no,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type,
       table_name || '.' || column_name NOT IN (
           'stores.opened_at', 'customers.created_at', 'menu_items.size', 'store_orders.customer_id'
       ) AS required,
       0::BIGINT AS row_count
FROM information_schema.columns
WHERE table_name IN ('stores', 'customers', 'ingredients', 'menu_items', 'menu_item_ingredients',
                     'store_orders', 'order_items')
