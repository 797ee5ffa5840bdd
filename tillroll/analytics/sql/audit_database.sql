WITH totalled AS (
    SELECT * FROM store_orders
    LEFT JOIN (SELECT order_id, sum(quantity * unit_price::DECIMAL(20, 2)) AS line_total
               FROM order_items GROUP BY ALL) USING (order_id)
), checked(table_name, id, rules) AS (
    SELECT 'stores', store_id, MAP {
        'address:too_long': length(address) > 255,
        'city:too_long': length(city) > 100,
        'phone_number:too_long': length(phone_number) > 20,
        'phone_number:repeated': count(*) OVER (PARTITION BY phone_number) > 1}
    FROM stores
    UNION ALL
    SELECT 'customers', customer_id, MAP {
        'first_name:too_long': length(first_name) > 100,
        'last_name:too_long': length(last_name) > 100,
        'email:too_long': length(email) > 255,
        'phone_number:too_long': length(phone_number) > 20,
        'email:repeated': count(*) OVER (PARTITION BY email) > 1,
        'phone_number:repeated': count(*) OVER (PARTITION BY phone_number) > 1}
    FROM customers
    UNION ALL
    SELECT 'ingredients', ingredient_id, MAP {
        'name:too_long': length(name) > 100,
        'unit:too_long': length(unit) > 20,
        'name:repeated': count(*) OVER (PARTITION BY name) > 1}
    FROM ingredients
    UNION ALL
    SELECT 'menu_items', item_id, MAP {
        'name:too_long': length(name) > 150,
        'category:too_long': length(category) > 50,
        'size:too_long': length(size) > 20}
    FROM menu_items
    UNION ALL
    SELECT 'menu_item_ingredients', item_id, MAP {
        'item_id:unknown': item_id NOT IN (SELECT item_id FROM menu_items),
        'ingredient_id:unknown': ingredient_id NOT IN (SELECT ingredient_id FROM ingredients)}
    FROM menu_item_ingredients
    UNION ALL
    SELECT 'orders', order_id, MAP {
        'customer_id:unknown':
            customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers),
        'store_id:unknown': store_id NOT IN (SELECT store_id FROM stores),
        'total_amount:not_sum_of_lines': total_amount <> line_total}
    FROM totalled
    UNION ALL
    SELECT 'order_items', order_item_id, MAP {
        'order_id:unknown': order_id NOT IN (SELECT order_id FROM store_orders),
        'item_id:unknown': item_id NOT IN (SELECT item_id FROM menu_items)}
    FROM order_items
)
SELECT table_name, rule.key AS reason, count(*) AS bad_rows, min(id) AS first_id
FROM (SELECT table_name, id, unnest(map_entries(rules)) AS rule FROM checked)
WHERE rule.value
GROUP BY ALL
