WITH sales AS (
    SELECT store_id, order_timestamp::DATE AS order_date, count(*) AS n, sum(total_amount) AS amount
    FROM store_orders GROUP BY ALL
), calendar AS (
    SELECT store_id,
           unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS order_date
    FROM (SELECT store_id, min(order_date) AS first_day, max(order_date) AS last_day
          FROM sales GROUP BY ALL)
), days AS (
    SELECT store_id, order_date, coalesce(n, 0) AS order_count,
           coalesce(amount, 0)::DECIMAL(20, 2) AS revenue
    FROM calendar LEFT JOIN sales USING (store_id, order_date)
)
SELECT *,
       (sum(revenue) OVER (by_date ROWS 6 PRECEDING))::DECIMAL(20, 2) AS revenue_7d,
       (sum(revenue) OVER by_date)::DECIMAL(20, 2) AS revenue_to_date
FROM days
WINDOW by_date AS (PARTITION BY store_id ORDER BY order_date)
