WITH sent AS (
    SELECT DISTINCT *, table_name AS t, coalesce(omitted_columns, []) AS omitted,
           TIMESTAMP '2025-04-01' AS now
    FROM insert_rows
), filled AS (
    SELECT row_id, batch_id, table_name,
        if(t = 'orders', if('store_id' IN omitted, NULL, store_id), NULL) AS store_id,
        if(t = 'orders', if('customer_id' IN omitted, NULL, customer_id), NULL) AS customer_id,
        if(t = 'menu_item_ingredients',
           if('ingredient_id' IN omitted, NULL, ingredient_id), NULL) AS ingredient_id,
        if(t IN ('menu_item_ingredients', 'order_items'),
           if('item_id' IN omitted, NULL, item_id), NULL) AS item_id,
        if(t = 'order_items', if('order_id' IN omitted, NULL, order_id), NULL) AS order_id,
        if(t = 'stores', if('address' IN omitted, NULL, address), NULL) AS address,
        if(t = 'stores', if('city' IN omitted, NULL, city), NULL) AS city,
        if(t = 'customers', if('first_name' IN omitted, NULL, first_name), NULL) AS first_name,
        if(t = 'customers', if('last_name' IN omitted, NULL, last_name), NULL) AS last_name,
        if(t = 'customers', if('email' IN omitted, NULL, email), NULL) AS email,
        if(t IN ('stores', 'customers'),
           if('phone_number' IN omitted, NULL, phone_number), NULL) AS phone_number,
        if(t IN ('ingredients', 'menu_items'), if('name' IN omitted, NULL, name), NULL) AS name,
        if(t = 'ingredients', if('unit' IN omitted, NULL, unit), NULL) AS unit,
        if(t = 'menu_items', if('category' IN omitted, NULL, category), NULL) AS category,
        if(t = 'menu_items', if('size' IN omitted, NULL, size), NULL) AS size,
        if(t = 'ingredients',
           if('stock_quantity' IN omitted, 0, stock_quantity), NULL) AS stock_quantity,
        if(t = 'menu_items', if('price' IN omitted, NULL, price), NULL) AS price,
        if(t = 'menu_item_ingredients',
           if('quantity_required' IN omitted, NULL, quantity_required), NULL) AS quantity_required,
        if(t = 'orders', if('total_amount' IN omitted, NULL, total_amount), NULL) AS total_amount,
        if(t = 'order_items', if('quantity' IN omitted, 1, quantity), NULL) AS quantity,
        if(t = 'order_items', if('unit_price' IN omitted, NULL, unit_price), NULL) AS unit_price,
        if(t = 'stores', if('opened_at' IN omitted, now, opened_at), NULL) AS opened_at,
        if(t = 'customers', if('created_at' IN omitted, now, created_at), NULL) AS created_at,
        if(t = 'orders',
           if('order_timestamp' IN omitted, now, order_timestamp), NULL) AS order_timestamp
    FROM sent
), typed AS (
    SELECT * REPLACE (
        try_cast(stock_quantity AS DECIMAL(10, 2)) AS stock_quantity,
        try_cast(price AS DECIMAL(10, 2)) AS price,
        try_cast(quantity_required AS DECIMAL(10, 2)) AS quantity_required,
        try_cast(total_amount AS DECIMAL(10, 2)) AS total_amount,
        try_cast(unit_price AS DECIMAL(10, 2)) AS unit_price,
        try_cast(quantity AS INTEGER) AS quantity)
    FROM filled
), checked AS (
    SELECT *, coalesce(CASE table_name
        WHEN 'stores' THEN
            length(address) <= 255 AND length(city) <= 100 AND length(phone_number) <= 20
            AND phone_number NOT IN (SELECT phone_number FROM stores)
            AND row_id = min(row_id) OVER (PARTITION BY table_name, phone_number)
        WHEN 'customers' THEN
            length(first_name) <= 100 AND length(last_name) <= 100
            AND length(email) <= 255 AND length(phone_number) <= 20
            AND email NOT IN (SELECT email FROM customers)
            AND phone_number NOT IN (SELECT phone_number FROM customers)
            AND row_id = min(row_id) OVER (PARTITION BY table_name, email)
            AND row_id = min(row_id) OVER (PARTITION BY table_name, phone_number)
        WHEN 'ingredients' THEN
            length(name) <= 100 AND length(unit) <= 20 AND stock_quantity IS NOT NULL
            AND name NOT IN (SELECT name FROM ingredients)
            AND row_id = min(row_id) OVER (PARTITION BY table_name, name)
        WHEN 'menu_items' THEN
            length(name) <= 150 AND length(category) <= 50 AND coalesce(length(size), 0) <= 20
            AND price IS NOT NULL
        WHEN 'menu_item_ingredients' THEN
            item_id IN (SELECT item_id FROM menu_items)
            AND ingredient_id IN (SELECT ingredient_id FROM ingredients)
            AND quantity_required IS NOT NULL
            AND [item_id, ingredient_id]
                NOT IN (SELECT [item_id, ingredient_id] FROM menu_item_ingredients)
            AND row_id = min(row_id) OVER (PARTITION BY table_name, item_id, ingredient_id)
        WHEN 'orders' THEN
            (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customers))
            AND store_id IN (SELECT store_id FROM stores)
            AND order_timestamp IS NOT NULL AND total_amount IS NOT NULL
        WHEN 'order_items' THEN
            order_id IN (SELECT order_id FROM store_orders)
            AND item_id IN (SELECT item_id FROM menu_items)
            AND quantity IS NOT NULL AND unit_price IS NOT NULL
        END, false) AS sound
    FROM typed
), accepted AS (
    SELECT * FROM checked QUALIFY bool_and(sound) OVER (PARTITION BY table_name, batch_id)
), largest (table_name, id) AS (
    SELECT 'stores', max(store_id) FROM stores
    UNION ALL SELECT 'customers', max(customer_id) FROM customers
    UNION ALL SELECT 'ingredients', max(ingredient_id) FROM ingredients
    UNION ALL SELECT 'menu_items', max(item_id) FROM menu_items
    UNION ALL SELECT 'orders', max(order_id) FROM store_orders
    UNION ALL SELECT 'order_items', max(order_item_id) FROM order_items
), numbered AS (
    SELECT *,
           coalesce(id, 0) + row_number() OVER (PARTITION BY table_name ORDER BY row_id) AS new_id
    FROM accepted LEFT JOIN largest USING (table_name)
)
SELECT row_id, table_name,
       if(table_name = 'stores', new_id, store_id) AS store_id,
       if(table_name = 'customers', new_id, customer_id) AS customer_id,
       if(table_name = 'ingredients', new_id, ingredient_id) AS ingredient_id,
       if(table_name = 'menu_items', new_id, item_id) AS item_id,
       if(table_name = 'orders', new_id, order_id) AS order_id,
       if(table_name = 'order_items', new_id, NULL) AS order_item_id,
       address, city, first_name, last_name, email, phone_number, name, unit, category, size,
       stock_quantity, price, quantity_required, total_amount, quantity, unit_price,
       opened_at, created_at, order_timestamp
FROM numbered
