SELECT *
FROM (
    SELECT store_id, order_timestamp AS rush_start, count(*) OVER span AS order_count,
           (sum(total_amount) OVER span)::DECIMAL(20, 2) AS revenue
    FROM store_orders
    WINDOW span AS (PARTITION BY store_id ORDER BY epoch_us(order_timestamp)
                    RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING)
)
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY order_count DESC, rush_start) = 1
