SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS order_count, sum(usd) AS total_usd
FROM (
    SELECT usd, time_bucket(INTERVAL 15 MINUTE, order_ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM current_orders
    WHERE order_ts IS NOT NULL
)
GROUP BY window_start
