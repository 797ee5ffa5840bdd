WITH documents AS (
    SELECT document_id, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS doc
    FROM (SELECT DISTINCT document_id, try_cast(body AS JSON) AS parsed FROM order_documents)
), people AS (
    SELECT doc ->> '$.customer.email' AS email,
           arg_max(doc ->> '$.customer.first_name', document_id) AS first_name,
           arg_max(doc ->> '$.customer.last_name', document_id) AS last_name,
           left(arg_max(doc ->> '$.customer.phone_number', document_id), 20) AS phone_number,
           count(*) AS document_count, min(document_id) AS first_document
    FROM documents
    WHERE json_type(doc, '$.customer.first_name') = 'VARCHAR'
      AND json_type(doc, '$.customer.last_name') = 'VARCHAR'
      AND json_type(doc, '$.customer.email') = 'VARCHAR'
      AND json_type(doc, '$.customer.phone_number') = 'VARCHAR'
    GROUP BY ALL
)
SELECT email,
       coalesce(stored_id, (SELECT coalesce(max(customer_id), 0) FROM customers)
                           + row_number() OVER (PARTITION BY stored_id IS NULL
                                                ORDER BY first_document))
       AS customer_id,
       stored_id IS NULL AS is_new, first_name, last_name, phone_number, document_count
FROM people
LEFT JOIN (SELECT email, min(customer_id) AS stored_id FROM customers GROUP BY ALL) USING (email)
