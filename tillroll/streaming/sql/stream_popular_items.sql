WITH counting AS (
    SELECT item_id, name, quantity
    FROM new_order_items JOIN menu_items USING (item_id)
    WHERE ticket_id IS NOT NULL AND line_no IS NOT NULL AND try_cast(quantity AS INT) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticket_id, line_no
                               ORDER BY received_at DESC, row_id DESC) = 1
)
SELECT item_id, name, count(*) AS line_count, sum(quantity)::BIGINT AS total_quantity_sold,
       (row_number() OVER (ORDER BY sum(quantity) DESC, item_id))::INT AS place
FROM counting GROUP BY item_id, name
