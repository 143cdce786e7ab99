SELECT payment_method, order_day, sum(usd) AS total_usd
FROM order_lines
GROUP BY payment_method, order_day
