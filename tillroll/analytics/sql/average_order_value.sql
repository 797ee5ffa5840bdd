-- DuckDB divides decimals as floats, so the mean is taken in whole cents.
SELECT (sign(cents) * ((2 * abs(cents) + n) // nullif(2 * n, 0)) * 0.01)::DECIMAL(10, 2)
       AS average_order_value
FROM (SELECT sum(total_amount * 100)::BIGINT AS cents, count(*) AS n FROM store_orders)
