SELECT customer_id, order_hour AS window_start, count(*) FILTER (in_gold) AS previous_lines, count(*) AS line_count
FROM order_lines
WHERE order_ts IS NOT NULL
GROUP BY customer_id, order_hour
HAVING line_count > 6 AND previous_lines <= 6
