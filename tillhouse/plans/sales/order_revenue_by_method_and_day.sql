SELECT
    payment_method, order_day, count(*) AS order_count, sum(usd) AS total_usd,
    sum(usd) FILTER (payment_status = 'PAID') AS paid_usd, avg(usd) AS mean_usd
FROM current_orders
GROUP BY payment_method, order_day
