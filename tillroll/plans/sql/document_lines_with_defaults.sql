WITH documents AS (
    SELECT document_id, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS doc
    FROM (SELECT DISTINCT document_id, try_cast(body AS JSON) AS parsed FROM order_documents)
), dated AS (
    SELECT *, CASE WHEN json_type(doc, '$.order_timestamp') IS NULL THEN TIMESTAMP '2025-04-01'
                   WHEN regexp_full_match(doc ->> '$.order_timestamp',
                                          '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                   THEN try_strptime(doc ->> '$.order_timestamp', '%Y-%m-%d %H:%M:%S')
              END AS order_timestamp
    FROM documents
), elements AS (
    SELECT document_id, order_timestamp, unnest(items) AS item,
           generate_subscripts(items, 1) AS line_no
    FROM (SELECT *, json_extract(doc, '$.items[*]') AS items FROM dated)
), typed AS (
    SELECT document_id, line_no::INT AS line_no,
           CASE WHEN json_type(item, '$.name') = 'VARCHAR' THEN item ->> '$.name' END AS item_name,
           CASE WHEN json_type(item, '$.quantity') IS NULL THEN 1
                WHEN json_type(item, '$.quantity') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(item ->> '$.quantity' AS INT) END AS quantity,
           json_type(item, '$.quantity') IS NULL AS quantity_defaulted,
           CASE WHEN json_type(item, '$.unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(item ->> '$.unit_price' AS DECIMAL(10, 2)) END AS unit_price,
           order_timestamp
    FROM elements WHERE json_type(item) = 'OBJECT'
)
SELECT * FROM typed
