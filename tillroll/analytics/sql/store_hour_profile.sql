SELECT store_id, weekday_no, hour_of_day, n AS number_of_orders,
       (sign(cents) * ((2 * abs(cents) + n) // (2 * n)) * 0.01)::DECIMAL(10, 2)
       AS average_order_value,
       (rank() OVER (PARTITION BY store_id ORDER BY n DESC))::INT AS busy_rank
FROM (
    SELECT store_id, isodow(order_timestamp)::INT AS weekday_no,
           hour(order_timestamp)::INT AS hour_of_day,
           count(*) AS n, sum(total_amount * 100)::BIGINT AS cents
    FROM store_orders GROUP BY ALL
)
