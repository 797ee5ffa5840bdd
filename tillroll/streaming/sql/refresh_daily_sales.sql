WITH sales AS (
    SELECT store_id, order_timestamp, total_amount AS amount FROM store_orders
    UNION ALL
    SELECT store_id, order_timestamp, round(total_amount, 2)
    FROM new_orders
    WHERE ticket_id IS NOT NULL AND store_id IS NOT NULL AND order_timestamp IS NOT NULL
      AND abs(total_amount) < 99999999.995
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY received_at DESC, row_id DESC) = 1
)
SELECT store_id, order_timestamp::DATE AS order_date, count(*) AS order_count,
       sum(amount)::DECIMAL(20, 2) AS revenue
FROM sales GROUP BY ALL
