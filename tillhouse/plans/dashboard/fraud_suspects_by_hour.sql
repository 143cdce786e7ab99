SELECT strftime(order_hour, '%Y-%m-%d') AS window_day, strftime(order_hour, '%H:%M:%S') AS window_hour,
    count(*) AS number_of_customers
FROM (SELECT order_hour FROM order_lines WHERE order_ts IS NOT NULL GROUP BY customer_id, order_hour HAVING count(*) > 6)
GROUP BY order_hour
