WITH refreshed AS (
    SELECT coin, quoted_rate FROM quotes
    WHERE quoted_rate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY coin ORDER BY fetched_at DESC, reply_id DESC) = 1
)
SELECT
    payment_method, order_day,
    count(*) FILTER (in_silver) AS first_run_lines,
    count(*) FILTER (NOT in_silver) AS second_run_lines,
    sum(total_amount * CASE WHEN in_silver THEN rate ELSE coalesce(quoted_rate, rate) END) AS total_usd
FROM order_lines
LEFT JOIN refreshed ON coin = lower(crypto_currency)
GROUP BY payment_method, order_day
