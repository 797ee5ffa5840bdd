WITH winners AS (
    SELECT item_id, round(new_amount, 2)::DECIMAL(10, 2) AS amount
    FROM change_requests WHERE request_type = 'set_price' AND abs(new_amount) < 99999999.995
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY received_at DESC, row_id DESC) = 1
), earned AS (
    SELECT item_id, sum(quantity * unit_price::DECIMAL(20, 2)) AS revenue
    FROM order_items GROUP BY ALL
)
SELECT item_id, price AS old_price, coalesce(amount, price) AS price,
       coalesce(revenue, 0)::DECIMAL(30, 2) AS past_revenue
FROM menu_items LEFT JOIN winners USING (item_id) LEFT JOIN earned USING (item_id)
