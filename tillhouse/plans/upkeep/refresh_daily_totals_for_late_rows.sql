SELECT
    order_day, count(*) FILTER (in_gold) AS old_lines, count(*) FILTER (NOT in_gold) AS new_lines, sum(usd) AS total_usd,
    CASE WHEN new_lines = 0 THEN 'kept' WHEN old_lines = 0 THEN 'added' ELSE 'updated' END AS change_kind
FROM order_lines
GROUP BY order_day
