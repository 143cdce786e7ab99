SELECT
    order_id, customer_id, order_ts, row_number() OVER in_order AS running_orders,
    sum(if(isfinite(usd), usd, 0)) OVER in_order AS running_usd,
    date_diff('second', lag(order_ts) OVER in_order, order_ts) AS seconds_since_previous
FROM current_orders
WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL
WINDOW in_order AS (PARTITION BY customer_id ORDER BY order_ts, order_id)
