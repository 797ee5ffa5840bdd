WITH prices AS (
    SELECT item_id, order_timestamp::DATE AS sale_day, unit_price, count(*) AS n
    FROM order_items JOIN store_orders USING (order_id) GROUP BY ALL
), daily AS (
    SELECT * FROM prices
    QUALIFY row_number() OVER (PARTITION BY item_id, sale_day ORDER BY n DESC, unit_price DESC) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY sale_day)
              - row_number() OVER (PARTITION BY item_id, unit_price ORDER BY sale_day) AS run
    FROM daily
)
SELECT item_id, min(sale_day) AS first_date, max(sale_day) AS last_date, unit_price,
       count(*) AS sale_days
FROM runs GROUP BY item_id, unit_price, run
