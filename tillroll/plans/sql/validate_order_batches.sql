WITH checked AS (
    SELECT batch_id,
           ticket_id IS NULL OR store_id IS NULL OR order_timestamp IS NULL OR total_amount IS NULL
           AS has_null,
           count(ticket_id) OVER (PARTITION BY batch_id, ticket_id) > 1 AS repeated,
           store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores)
           OR customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
           AS orphan,
           abs(total_amount) >= 99999999.995 AS too_large
    FROM (SELECT DISTINCT * FROM new_orders)
)
SELECT batch_id, count(*) AS row_count, count(*) FILTER (has_null) AS null_rows,
       count(*) FILTER (repeated) AS repeated_rows, count(*) FILTER (orphan) AS orphan_rows,
       count(*) FILTER (too_large) AS overflow_rows,
       null_rows + repeated_rows + orphan_rows + overflow_rows = 0 AS accepted
FROM checked GROUP BY batch_id
