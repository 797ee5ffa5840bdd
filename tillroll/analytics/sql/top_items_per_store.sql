SELECT store_id, order_month,
       (row_number() OVER (PARTITION BY store_id, order_month ORDER BY units DESC, item_id))::INT
       AS place,
       item_id, name, units AS total_quantity_sold
FROM (
    SELECT store_id, date_trunc('month', order_timestamp)::DATE AS order_month, item_id, name,
           sum(quantity)::BIGINT AS units
    FROM order_items JOIN store_orders USING (order_id) JOIN menu_items USING (item_id)
    GROUP BY ALL
)
QUALIFY place <= 3
