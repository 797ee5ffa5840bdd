WITH answers(question, subject_id, measure, kept) AS (
    SELECT 'store_revenue', store_id, sum(total_amount), NULL
    FROM store_orders SEMI JOIN stores USING (store_id) GROUP BY store_id
    UNION ALL
    SELECT 'top_customers', customer_id, sum(total_amount), 10
    FROM store_orders SEMI JOIN customers USING (customer_id) GROUP BY customer_id
    UNION ALL
    SELECT 'popular_item', item_id, sum(quantity)::BIGINT, 1
    FROM order_items SEMI JOIN menu_items USING (item_id) GROUP BY item_id
    UNION ALL
    SELECT 'busiest_hours', hour(order_timestamp), count(*), NULL
    FROM store_orders GROUP BY hour(order_timestamp)
    UNION ALL
    SELECT 'average_order_value', NULL,
           sign(cents) * ((2 * abs(cents) + n) // nullif(2 * n, 0)) * 0.01, NULL
    FROM (SELECT sum(total_amount * 100)::BIGINT AS cents, count(*) AS n FROM store_orders)
)
SELECT question,
       (row_number() OVER (PARTITION BY question ORDER BY measure DESC, subject_id))::INT AS place,
       subject_id, measure::DECIMAL(20, 2) AS measure
FROM answers
QUALIFY kept IS NULL OR place <= kept
