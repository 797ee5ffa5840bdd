SELECT order_id, customer_id, row_number() OVER in_order AS order_no,
       (order_timestamp::DATE - lag(order_timestamp::DATE) OVER in_order)::INT
       AS days_since_previous,
       (sum(total_amount) OVER in_order)::DECIMAL(20, 2) AS spend_to_date
FROM store_orders
WHERE customer_id IS NOT NULL
WINDOW in_order AS (PARTITION BY customer_id ORDER BY order_timestamp, order_id)
