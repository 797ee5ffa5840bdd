SELECT email, row_id, first_name, last_name, phone_number, received_at,
       count(*) OVER (PARTITION BY email) AS attempts
FROM (SELECT DISTINCT * REPLACE (left(phone_number, 20) AS phone_number) FROM new_customers)
WHERE length(first_name) <= 100 AND length(last_name) <= 100 AND length(email) <= 255
  AND phone_number IS NOT NULL
  AND email NOT IN (SELECT email FROM customers)
  AND phone_number NOT IN (SELECT phone_number FROM customers)
QUALIFY row_number() OVER (PARTITION BY email ORDER BY received_at, row_id) = 1
