SELECT item_id, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(quantity * unit_price::DECIMAL(20, 2)), 0)::DECIMAL(30, 2) AS charged_revenue,
       coalesce(sum(quantity * price::DECIMAL(20, 2)), 0)::DECIMAL(30, 2) AS current_revenue,
       (current_revenue - charged_revenue)::DECIMAL(30, 2) AS difference,
       count(*) FILTER (unit_price <> price) AS repriced_lines
FROM menu_items LEFT JOIN order_items USING (item_id)
GROUP BY item_id
