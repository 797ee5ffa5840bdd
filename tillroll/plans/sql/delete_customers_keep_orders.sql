WITH deleted AS (
    SELECT DISTINCT customer_id AS deleted_id
    FROM change_requests SEMI JOIN customers USING (customer_id)
    WHERE request_type = 'delete_customer'
)
SELECT order_id, nullif(customer_id, deleted_id) AS customer_id, store_id, order_timestamp,
       total_amount, deleted_id IS NOT NULL AS detached
FROM store_orders LEFT JOIN deleted ON deleted_id = customer_id
