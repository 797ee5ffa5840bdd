WITH signups AS (
    SELECT DISTINCT * REPLACE (left(phone_number, 20) AS phone_number) FROM new_customers
), checked AS (
    SELECT *, coalesce(
        length(first_name) > 100 OR length(last_name) > 100 OR length(email) > 255
        OR phone_number IS NULL
        OR email IN (SELECT email FROM customers)
        OR phone_number IN (SELECT phone_number FROM customers)
        OR row_id > min(row_id) OVER (PARTITION BY email)
        OR row_id > min(row_id) OVER (PARTITION BY phone_number), true) AS bad
    FROM signups
)
SELECT row_id,
       (SELECT coalesce(max(customer_id), 0) FROM customers) + row_number() OVER (ORDER BY row_id)
       AS customer_id,
       first_name, last_name, email, phone_number, TIMESTAMP '2025-04-01' AS created_at
FROM checked
WHERE batch_id NOT IN (SELECT batch_id FROM checked WHERE bad)
