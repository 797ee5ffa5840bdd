WITH cells AS (
    SELECT DISTINCT 'new_customers' AS table_name, row_id,
           unnest(['first_name', 'last_name', 'email', 'phone_number']) AS column_name,
           unnest([first_name IS NULL, last_name IS NULL, email IS NULL, phone_number IS NULL])
           AS is_null
    FROM new_customers
    UNION ALL
    SELECT DISTINCT 'new_orders', row_id,
           unnest(['ticket_id', 'store_id', 'order_timestamp', 'total_amount']),
           unnest([ticket_id IS NULL, store_id IS NULL, order_timestamp IS NULL,
                   total_amount IS NULL])
    FROM new_orders
    UNION ALL
    SELECT DISTINCT 'new_order_items', row_id,
           unnest(['ticket_id', 'line_no', 'item_id', 'quantity']),
           unnest([ticket_id IS NULL, line_no IS NULL, item_id IS NULL, quantity IS NULL])
    FROM new_order_items
), required(table_name, column_name) AS (
    SELECT 'new_customers', unnest(['first_name', 'last_name', 'email', 'phone_number'])
    UNION ALL
    SELECT 'new_orders', unnest(['ticket_id', 'store_id', 'order_timestamp', 'total_amount'])
    UNION ALL SELECT 'new_order_items', unnest(['ticket_id', 'line_no', 'item_id', 'quantity'])
)
SELECT table_name, column_name, count(row_id) AS rows_checked,
       count(*) FILTER (is_null) AS null_rows, min(row_id) FILTER (is_null) AS first_row_id
FROM required LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
