WITH tickets AS (
    SELECT store_id, round(total_amount, 2) AS amount
    FROM new_orders SEMI JOIN stores USING (store_id)
    WHERE ticket_id IS NOT NULL AND abs(total_amount) < 99999999.995
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY received_at DESC, row_id DESC) = 1
)
SELECT store_id, city, address, n AS order_count, (cents * 0.01)::DECIMAL(20, 2) AS total_revenue,
       (sign(cents) * ((2 * abs(cents) + n) // (2 * n)) * 0.01)::DECIMAL(10, 2)
       AS average_order_value
FROM (SELECT store_id, count(*) AS n, sum(amount * 100)::BIGINT AS cents FROM tickets GROUP BY ALL)
JOIN stores USING (store_id)
