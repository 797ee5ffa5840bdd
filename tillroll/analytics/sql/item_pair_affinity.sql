WITH bought AS (
    SELECT DISTINCT order_id, item_id FROM order_items WHERE quantity > 0
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n FROM bought
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS orders_together,
       count(*) / a.n AS confidence_a_to_b, count(*) / b.n AS confidence_b_to_a,
       count(*) / a.n * (SELECT count(DISTINCT order_id) FROM bought) / b.n AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.n, b.n
HAVING count(*) >= 5
