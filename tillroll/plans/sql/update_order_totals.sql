WITH winners AS (
    SELECT order_id, round(new_amount, 2)::DECIMAL(10, 2) AS amount
    FROM change_requests WHERE request_type = 'set_total' AND abs(new_amount) < 99999999.995
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, row_id DESC) = 1
)
SELECT order_id, customer_id, store_id, order_timestamp,
       coalesce(amount, total_amount) AS total_amount, amount IS NOT NULL AS "matched"
FROM store_orders LEFT JOIN winners USING (order_id)
