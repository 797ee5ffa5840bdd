WITH amounts AS (
    SELECT customer_id, total_amount AS amount FROM store_orders
    UNION ALL
    SELECT customer_id, round(total_amount, 2)
    FROM new_orders WHERE ticket_id IS NOT NULL AND abs(total_amount) < 99999999.995
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY received_at DESC, row_id DESC) = 1
)
SELECT customer_id, first_name, last_name, sum(amount)::DECIMAL(20, 2) AS lifetime_spend
FROM amounts JOIN customers USING (customer_id)
GROUP BY ALL
ORDER BY lifetime_spend DESC, customer_id
LIMIT 10
