WITH customers AS (
    SELECT
        customer_id, (max(max(order_day)) OVER () - max(order_day))::INTEGER AS recency_days, count(*) AS order_count,
        coalesce(sum(floor(usd)) FILTER (isfinite(usd)), 0) AS whole_usd
    FROM current_orders
    WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL
    GROUP BY customer_id
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY whole_usd) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM customers
