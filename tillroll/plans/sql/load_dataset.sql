WITH totalled AS (
    SELECT customer_id, store_id, coalesce(line_total, total_amount) AS total
    FROM store_orders
    LEFT JOIN (SELECT order_id, sum(quantity * unit_price::DECIMAL(20, 2)) AS line_total
               FROM order_items GROUP BY ALL) USING (order_id)
), checked(table_name, bad) AS (
    SELECT 'stores', length(address) > 255 OR length(city) > 100 OR length(phone_number) > 20
                     OR count(*) OVER (PARTITION BY phone_number) > 1
    FROM stores
    UNION ALL
    SELECT 'customers', length(first_name) > 100 OR length(last_name) > 100 OR length(email) > 255
                        OR length(phone_number) > 20 OR count(*) OVER (PARTITION BY email) > 1
                        OR count(*) OVER (PARTITION BY phone_number) > 1
    FROM customers
    UNION ALL
    SELECT 'ingredients', length(name) > 100 OR length(unit) > 20
                          OR count(*) OVER (PARTITION BY name) > 1
    FROM ingredients
    UNION ALL
    SELECT 'menu_items', length(name) > 150 OR length(category) > 50 OR length(size) > 20
    FROM menu_items
    UNION ALL
    SELECT 'menu_item_ingredients', item_id NOT IN (SELECT item_id FROM menu_items)
                                    OR ingredient_id NOT IN (SELECT ingredient_id FROM ingredients)
    FROM menu_item_ingredients
    UNION ALL
    SELECT 'orders', abs(total) > 99999999.99 OR store_id NOT IN (SELECT store_id FROM stores)
                     OR customer_id IS NOT NULL
                        AND customer_id NOT IN (SELECT customer_id FROM customers)
    FROM totalled
    UNION ALL
    SELECT 'order_items', order_id NOT IN (SELECT order_id FROM store_orders)
                          OR item_id NOT IN (SELECT item_id FROM menu_items)
    FROM order_items
), counted AS (
    SELECT names.table_name, count(checked.table_name) AS rows_read,
           count(*) FILTER (bad) AS bad_rows,
           sum(count(*) FILTER (bad)) OVER () = 0 AS loaded
    FROM unnest(['stores', 'customers', 'ingredients', 'menu_items', 'menu_item_ingredients',
                 'orders', 'order_items']) AS names(table_name)
    LEFT JOIN checked ON checked.table_name = names.table_name
    GROUP BY names.table_name
)
SELECT table_name, rows_read, bad_rows, if(loaded, rows_read, 0) AS rows_loaded,
       CASE WHEN table_name = 'orders'
            THEN if(loaded, (SELECT coalesce(sum(total), 0) FROM totalled), 0)
       END::DECIMAL(20, 2) AS amount_loaded
FROM counted
