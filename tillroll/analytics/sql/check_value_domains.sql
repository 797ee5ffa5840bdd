SELECT 'new_customers' AS table_name, row_id, column_name, 'too_long' AS violation,
       length(cell)::INT AS text_length
FROM (
    SELECT row_id, unnest(['first_name', 'last_name', 'email', 'phone_number']) AS column_name,
           unnest([first_name, last_name, email, phone_number]) AS cell,
           unnest([100, 100, 255, 20]) AS longest
    FROM new_customers
)
WHERE length(cell) > longest
UNION
SELECT 'new_orders', row_id, 'total_amount', 'out_of_range', NULL
FROM new_orders WHERE abs(total_amount) >= 99999999.995
UNION
SELECT 'new_order_items', row_id, 'quantity', 'out_of_range', NULL
FROM new_order_items WHERE quantity NOT BETWEEN -2147483648 AND 2147483647
