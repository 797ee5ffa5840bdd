WITH held(rule_name, repeated_value, row_id) AS (
    SELECT 'customers.email', email, NULL::BIGINT FROM customers
    UNION ALL SELECT 'customers.phone_number', phone_number, NULL FROM customers
    UNION ALL SELECT 'stores.phone_number', phone_number, NULL FROM stores
    UNION ALL SELECT 'ingredients.name', name, NULL FROM ingredients
    UNION ALL SELECT 'customers.email', email, row_id FROM new_customers
    UNION ALL SELECT 'customers.phone_number', phone_number, row_id FROM new_customers
)
SELECT rule_name, repeated_value, count(*) - count(row_id) AS stored_rows,
       count(DISTINCT row_id) AS new_rows
FROM held WHERE repeated_value IS NOT NULL
GROUP BY ALL
HAVING stored_rows + new_rows > 1
