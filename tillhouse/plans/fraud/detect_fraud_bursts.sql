SELECT customer_id, order_hour AS window_start, order_hour + INTERVAL 1 HOUR AS window_end, count(*) AS line_count
FROM order_lines
WHERE order_ts IS NOT NULL
GROUP BY customer_id, order_hour
HAVING count(*) > 6
