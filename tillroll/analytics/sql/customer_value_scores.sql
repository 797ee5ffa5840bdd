WITH buyers AS (
    SELECT customer_id,
           ((SELECT max(order_timestamp)::DATE FROM store_orders) - max(order_timestamp)::DATE)::INT
           AS recency_days,
           count(*) AS order_count, sum(total_amount)::DECIMAL(20, 2) AS lifetime_spend
    FROM store_orders JOIN customers USING (customer_id)
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
       AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT
       AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY lifetime_spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM buyers
