SELECT
    order_id, customer_id, order_ts, country,
    lag(order_id) OVER history AS previous_order_id,
    lag(country) OVER history AS previous_country,
    date_diff('second', lag(order_ts) OVER history, order_ts) AS seconds_apart
FROM current_orders
WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL AND country <> 'Unknown'
WINDOW history AS (PARTITION BY customer_id ORDER BY order_ts, order_id)
QUALIFY country <> previous_country AND seconds_apart <= 3600
