SELECT customer_id, email, order_id, store_id, order_timestamp, total_amount
FROM customers LEFT JOIN store_orders USING (customer_id)
WHERE email IN (SELECT email FROM new_customers)
