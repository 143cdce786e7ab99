WITH marked AS (
    SELECT
        customer_id, order_id, order_ts,
        coalesce(order_ts - lag(order_ts) OVER (PARTITION BY customer_id ORDER BY order_ts) > INTERVAL 30 MINUTE, true)
            AS opens
    FROM records
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_ts IS NOT NULL
)
SELECT customer_id, min(order_ts) AS session_start, max(order_ts) AS session_end, count(DISTINCT order_id) AS order_count
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY customer_id ORDER BY order_ts) AS session_no FROM marked)
GROUP BY customer_id, session_no
