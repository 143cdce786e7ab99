SELECT category, count(DISTINCT order_id) AS order_count, count(*) AS line_count, sum(quantity)::BIGINT AS unit_count
FROM order_lines
WHERE is_latest
GROUP BY category
