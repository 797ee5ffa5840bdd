WITH baskets AS (
    SELECT order_id, list([item_id, units] ORDER BY item_id) AS basket
    FROM (SELECT order_id, item_id, sum(quantity)::BIGINT AS units FROM order_items GROUP BY ALL)
    GROUP BY ALL
)
SELECT order_id, lag(order_id) OVER alike AS previous_order_id, customer_id, store_id, total_amount
FROM store_orders JOIN baskets USING (order_id)
WHERE customer_id IS NOT NULL
WINDOW alike AS (PARTITION BY customer_id, store_id, basket ORDER BY order_timestamp, order_id)
QUALIFY order_timestamp <= lag(order_timestamp) OVER alike + INTERVAL 120 SECOND
