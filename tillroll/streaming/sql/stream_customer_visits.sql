WITH moments AS (
    SELECT *, order_timestamp > lag(order_timestamp) OVER in_order + INTERVAL 30 MINUTE
              AS opens_visit
    FROM (SELECT DISTINCT customer_id, store_id, order_timestamp FROM new_orders)
    WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND order_timestamp IS NOT NULL
    WINDOW in_order AS (PARTITION BY customer_id, store_id ORDER BY order_timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (opens_visit)
              OVER (PARTITION BY customer_id, store_id ORDER BY order_timestamp) AS visit_no
    FROM moments
)
SELECT customer_id, store_id,
       min(order_timestamp) AS visit_start, max(order_timestamp) AS visit_end,
       count(*) AS event_count
FROM numbered GROUP BY customer_id, store_id, visit_no
