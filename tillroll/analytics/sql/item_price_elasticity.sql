WITH prices AS (
    SELECT item_id, date_trunc('week', order_timestamp) AS sale_week, unit_price,
           count(*) AS n, sum(quantity) AS units
    FROM order_items JOIN store_orders USING (order_id)
    WHERE quantity > 0 AND unit_price > 0 GROUP BY ALL
), weekly AS (
    SELECT item_id, unit_price,
           sum(units) OVER (PARTITION BY item_id, sale_week)
           / sum(units) OVER (PARTITION BY sale_week) AS unit_share
    FROM prices
    QUALIFY row_number() OVER (PARTITION BY item_id, sale_week ORDER BY n DESC, unit_price DESC) = 1
)
SELECT item_id, count(*) AS week_count,
       regr_slope(ln(unit_share), ln(unit_price)) AS elasticity,
       regr_intercept(ln(unit_share), ln(unit_price)) AS intercept
FROM weekly GROUP BY item_id
HAVING count(*) >= 8 AND count(DISTINCT unit_price) > 1
