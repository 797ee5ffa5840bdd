WITH dated AS (
    SELECT customer_id, total_amount, date_trunc('month', order_timestamp)::DATE AS order_month,
           min(order_month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM store_orders WHERE customer_id IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention,
       sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM dated JOIN sizes USING (cohort_month)
GROUP BY cohort_month, order_month, cohort_size
