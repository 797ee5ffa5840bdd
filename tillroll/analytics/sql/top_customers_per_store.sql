SELECT store_id,
       (row_number() OVER (PARTITION BY store_id ORDER BY spend DESC, customer_id))::INT AS place,
       customer_id, first_name, last_name, spend,
       spend::DOUBLE / nullif(revenue, 0)::DOUBLE AS revenue_share
FROM (SELECT store_id, customer_id, sum(total_amount)::DECIMAL(20, 2) AS spend
      FROM store_orders GROUP BY ALL)
JOIN customers USING (customer_id)
JOIN (SELECT store_id, sum(total_amount) AS revenue FROM store_orders GROUP BY ALL) USING (store_id)
QUALIFY place <= 10
