SELECT
    grouping(payment_method, payment_status, order_status)::INTEGER AS rolled_up,
    payment_method, payment_status, order_status, count(*) AS order_count, sum(usd) AS total_usd
FROM current_orders
GROUP BY CUBE (payment_method, payment_status, order_status)
HAVING count(*) > 0
