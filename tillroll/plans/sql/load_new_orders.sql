WITH headers AS (
    SELECT * FROM new_orders
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY received_at DESC, row_id DESC) = 1
), ticket_lines AS (
    SELECT ticket_id, item_id, try_cast(quantity AS INT) AS quantity
    FROM new_order_items WHERE line_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticket_id, line_no
                               ORDER BY received_at DESC, row_id DESC) = 1
), sums AS (
    SELECT ticket_id, count(*) AS line_count, sum(quantity * price::DECIMAL(20, 2)) AS total
    FROM ticket_lines LEFT JOIN menu_items USING (item_id)
    GROUP BY ticket_id
    HAVING count(quantity) = count(*) AND count(price) = count(*) AND abs(total) <= 99999999.99
)
SELECT ticket_id,
       (SELECT coalesce(max(order_id), 0) FROM store_orders) + row_number() OVER by_ticket
       AS order_id,
       customer_id, store_id, order_timestamp, line_count,
       ((SELECT coalesce(max(order_item_id), 0) FROM order_items)
        + sum(line_count) OVER by_ticket - line_count + 1)::BIGINT AS first_line_id,
       total::DECIMAL(10, 2) AS total_amount
FROM headers JOIN sums USING (ticket_id)
WHERE order_timestamp IS NOT NULL AND store_id IN (SELECT store_id FROM stores)
  AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customers))
WINDOW by_ticket AS (ORDER BY ticket_id)
