WITH asked AS (
    SELECT item_id,
           bool_or(item_id IN (SELECT item_id FROM order_items)) OVER (PARTITION BY request_id)
           AS refused
    FROM change_requests SEMI JOIN menu_items USING (item_id) WHERE request_type = 'delete_item'
), outcomes AS (
    SELECT item_id,
           CASE WHEN item_id IN (SELECT item_id FROM asked WHERE NOT refused) THEN 'deleted'
                WHEN item_id IN (SELECT item_id FROM asked) THEN 'refused'
                ELSE 'untouched' END AS outcome,
           (SELECT count(*) FROM menu_item_ingredients r WHERE r.item_id = m.item_id)
           AS recipe_rows_before
    FROM menu_items m
)
SELECT *, if(outcome = 'deleted', 0, recipe_rows_before) AS recipe_rows_after FROM outcomes
