SELECT customer_id, order_hour AS window_start, count(DISTINCT order_id) AS order_count
FROM records
WHERE order_ts IS NOT NULL
GROUP BY customer_id, order_hour
HAVING order_count > 6
