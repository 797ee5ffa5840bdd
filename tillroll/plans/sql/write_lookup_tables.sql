WITH asked AS (
    SELECT 'email' AS lookup_name, email AS lookup_value FROM new_customers
    UNION SELECT 'phone_number', phone_number FROM new_customers
    UNION SELECT 'customer_id', customer_id::VARCHAR FROM change_requests
    UNION SELECT 'item_id', item_id::VARCHAR FROM change_requests
), stored AS (
    SELECT 'email' AS lookup_name, email AS lookup_value, customer_id AS id,
           NULL::DECIMAL(30, 2) AS amount
    FROM customers
    UNION ALL SELECT 'phone_number', phone_number, customer_id, NULL FROM customers
    UNION ALL SELECT 'customer_id', customer_id::VARCHAR, order_id, total_amount FROM store_orders
    UNION ALL SELECT 'item_id', item_id::VARCHAR, order_item_id,
                     quantity * unit_price::DECIMAL(20, 2)
    FROM order_items
)
SELECT lookup_name, lookup_value, count(id) AS row_count, min(id) AS first_id, max(id) AS last_id,
       sum(amount) AS amount
FROM asked LEFT JOIN stored USING (lookup_name, lookup_value)
WHERE lookup_value IS NOT NULL
GROUP BY ALL
