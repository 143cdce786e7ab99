SELECT customer_id, count(*) AS order_count, sum(usd) AS total_usd, max(order_ts) AS last_order_ts
FROM current_orders
GROUP BY customer_id
