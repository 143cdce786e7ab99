SELECT
    customer_id, len(times) AS order_count,
    CASE WHEN len(times) > 3500 THEN 'VIP' WHEN len(times) > 900 THEN 'Regular' ELSE 'Normal' END AS segment,
    times[1] AS first_order_ts, times[901] AS regular_since, times[3501] AS vip_since
FROM (SELECT customer_id, list(order_ts ORDER BY order_ts NULLS LAST) AS times FROM current_orders GROUP BY customer_id)
