WITH kept AS (
    SELECT * REPLACE (left(phone_number, 20) AS phone_number) FROM new_customers
    WHERE length(first_name) <= 100 AND length(last_name) <= 100 AND length(email) <= 255
      AND phone_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY received_at DESC, row_id DESC) = 1
), accepted AS (
    SELECT *
    FROM (SELECT * FROM kept QUALIFY row_id = min(row_id) OVER (PARTITION BY phone_number)) k
    WHERE NOT EXISTS (SELECT 1 FROM customers c
                      WHERE c.phone_number = k.phone_number AND c.email <> k.email)
)
SELECT customer_id, coalesce(a.first_name, c.first_name) AS first_name,
       coalesce(a.last_name, c.last_name) AS last_name, email,
       coalesce(a.phone_number, c.phone_number) AS phone_number, created_at,
       CASE WHEN a.first_name <> c.first_name OR a.last_name <> c.last_name
                 OR a.phone_number <> c.phone_number THEN 'updated' ELSE 'unchanged' END AS outcome
FROM customers c LEFT JOIN accepted a USING (email)
UNION ALL
SELECT (SELECT coalesce(max(customer_id), 0) FROM customers) + row_number() OVER (ORDER BY row_id),
       first_name, last_name, email, phone_number, TIMESTAMP '2025-04-01', 'inserted'
FROM accepted ANTI JOIN customers USING (email)
