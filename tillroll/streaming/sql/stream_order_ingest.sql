SELECT ticket_id, row_id, customer_id, store_id, order_timestamp,
       round(sent.total_amount, 2)::DECIMAL(10, 2) AS total_amount
FROM new_orders sent
WHERE ticket_id IS NOT NULL AND order_timestamp IS NOT NULL
  AND abs(sent.total_amount) < 99999999.995
  AND store_id IN (SELECT store_id FROM stores)
  AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customers))
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY received_at DESC, row_id DESC) = 1
