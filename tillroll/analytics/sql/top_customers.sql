SELECT customer_id, first_name, last_name, spend::DECIMAL(20, 2) AS lifetime_spend
FROM (SELECT customer_id, sum(total_amount) AS spend FROM store_orders GROUP BY ALL)
JOIN customers USING (customer_id)
ORDER BY lifetime_spend DESC, customer_id
LIMIT 10
