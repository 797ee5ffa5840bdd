WITH headers AS (
    SELECT ticket_id, store_id, true AS has_header FROM new_orders WHERE ticket_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY received_at DESC, row_id DESC) = 1
), counting AS (
    SELECT ticket_id, try_cast(quantity AS INT) * price::DECIMAL(20, 2) AS amount
    FROM new_order_items JOIN menu_items USING (item_id)
    WHERE ticket_id IS NOT NULL AND line_no IS NOT NULL AND try_cast(quantity AS INT) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticket_id, line_no
                               ORDER BY received_at DESC, row_id DESC) = 1
)
SELECT ticket_id,
       CASE WHEN has_header IS NULL THEN 'no_header' WHEN n IS NULL THEN 'no_lines'
            ELSE 'matched' END
       AS status,
       store_id, coalesce(n, 0) AS line_count, coalesce(total, 0)::DECIMAL(30, 2) AS total_amount
FROM headers
FULL JOIN (SELECT ticket_id, count(*) AS n, sum(amount) AS total FROM counting GROUP BY ALL)
USING (ticket_id)
