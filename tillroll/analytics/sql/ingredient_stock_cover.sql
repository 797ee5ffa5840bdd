WITH usage AS (
    SELECT ingredient_id, sum(quantity * quantity_required::DECIMAL(20, 2)) AS used
    FROM order_items JOIN store_orders USING (order_id) JOIN menu_item_ingredients USING (item_id)
    WHERE order_timestamp::DATE > (SELECT max(order_timestamp)::DATE - 28 FROM store_orders)
    GROUP BY ALL
)
SELECT ingredient_id, name, unit, stock_quantity, coalesce(used, 0)::DECIMAL(30, 2) AS used_28d,
       CASE WHEN used > 0 THEN (stock_quantity * 28)::DOUBLE / used::DOUBLE END AS days_of_cover
FROM ingredients LEFT JOIN usage USING (ingredient_id)
