WITH calendar AS (
    SELECT unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE AS order_day FROM current_orders
),
days AS (
    SELECT order_day, count(order_id) AS order_count, coalesce(sum(usd) FILTER (isfinite(usd)), 0) AS total_usd
    FROM calendar LEFT JOIN current_orders USING (order_day)
    GROUP BY order_day
)
SELECT
    *, lag(total_usd) OVER (ORDER BY order_day) AS previous_usd,
    avg(total_usd) OVER (ORDER BY order_day ROWS 6 PRECEDING) AS moving_avg_usd
FROM days
