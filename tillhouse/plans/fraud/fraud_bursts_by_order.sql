SELECT customer_id, order_hour AS window_start, count(*) AS order_count, sum(usd) AS total_usd
FROM current_orders
WHERE order_ts IS NOT NULL
GROUP BY customer_id, order_hour
HAVING count(*) > 6
