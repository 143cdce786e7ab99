SELECT *, (sum(day_units) OVER (PARTITION BY category ORDER BY order_day))::BIGINT AS running_units
FROM (
    SELECT category, order_day, sum(coalesce(quantity, 0))::BIGINT AS day_units
    FROM order_lines
    WHERE is_latest AND order_ts IS NOT NULL
    GROUP BY category, order_day
)
