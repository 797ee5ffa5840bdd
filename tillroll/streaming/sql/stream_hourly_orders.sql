WITH tickets AS (
    SELECT * FROM new_orders
    WHERE ticket_id IS NOT NULL AND store_id IS NOT NULL AND order_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY received_at, row_id) = 1
)
SELECT store_id, date_trunc('hour', order_timestamp) AS hour_start, count(*) AS number_of_orders,
       count(*) FILTER (received_at > order_timestamp + INTERVAL 60 MINUTE) AS late_orders
FROM tickets GROUP BY ALL
