SELECT table_name, ticket_id, line_no,
       CASE WHEN null_key THEN 'null_key' ELSE 'repeated_key' END AS violation,
       count(*) AS n_rows, count(DISTINCT row_id) AS n_versions
FROM (
    SELECT 'new_orders' AS table_name, row_id, ticket_id, NULL::INT AS line_no,
           ticket_id IS NULL AS null_key
    FROM new_orders
    UNION ALL
    SELECT 'new_order_items', row_id, ticket_id, line_no, ticket_id IS NULL OR line_no IS NULL
    FROM new_order_items
)
GROUP BY table_name, ticket_id, line_no, null_key
HAVING null_key OR count(*) > 1
