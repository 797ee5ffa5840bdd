WITH kept_stores AS (
    SELECT store_id FROM stores
    QUALIFY count(*) OVER (PARTITION BY phone_number) = 1
            AND length(address) <= 255 AND length(city) <= 100 AND length(phone_number) <= 20
), kept_customers AS (
    SELECT customer_id FROM customers
    QUALIFY count(*) OVER (PARTITION BY email) = 1 AND count(*) OVER (PARTITION BY phone_number) = 1
            AND length(first_name) <= 100 AND length(last_name) <= 100
            AND length(email) <= 255 AND length(phone_number) <= 20
), kept_ingredients AS (
    SELECT ingredient_id FROM ingredients
    QUALIFY count(*) OVER (PARTITION BY name) = 1 AND length(name) <= 100 AND length(unit) <= 20
), kept_items AS (
    SELECT item_id FROM menu_items
    WHERE length(name) <= 150 AND length(category) <= 50 AND coalesce(length(size), 0) <= 20
), kept_recipes AS (
    SELECT item_id FROM menu_item_ingredients
    SEMI JOIN kept_items USING (item_id) SEMI JOIN kept_ingredients USING (ingredient_id)
), kept_orders AS (
    SELECT order_id, total_amount FROM store_orders SEMI JOIN kept_stores USING (store_id)
), kept_lines AS (
    SELECT order_id FROM order_items
    SEMI JOIN kept_orders USING (order_id) SEMI JOIN kept_items USING (item_id)
), counted(table_name, rows_read, rows_loaded) AS (
    SELECT 'stores', count(*), (SELECT count(*) FROM kept_stores) FROM stores
    UNION ALL
    SELECT 'customers', count(*), (SELECT count(*) FROM kept_customers) FROM customers
    UNION ALL
    SELECT 'ingredients', count(*), (SELECT count(*) FROM kept_ingredients) FROM ingredients
    UNION ALL
    SELECT 'menu_items', count(*), (SELECT count(*) FROM kept_items) FROM menu_items
    UNION ALL
    SELECT 'menu_item_ingredients', count(*), (SELECT count(*) FROM kept_recipes)
    FROM menu_item_ingredients
    UNION ALL
    SELECT 'orders', count(*), (SELECT count(*) FROM kept_orders) FROM store_orders
    UNION ALL
    SELECT 'order_items', count(*), (SELECT count(*) FROM kept_lines) FROM order_items
)
SELECT table_name, rows_read, rows_read - rows_loaded AS bad_rows, rows_loaded,
       CASE WHEN table_name = 'orders' THEN (SELECT coalesce(sum(total_amount), 0) FROM kept_orders)
       END::DECIMAL(20, 2) AS amount_loaded
FROM counted
