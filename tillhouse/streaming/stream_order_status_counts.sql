SELECT payment_status, order_status, count(*) AS order_count
FROM current_orders
GROUP BY payment_status, order_status
