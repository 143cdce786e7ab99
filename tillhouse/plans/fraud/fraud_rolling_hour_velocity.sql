SELECT
    order_id, customer_id, order_ts,
    count(*) OVER (
        PARTITION BY customer_id ORDER BY order_ts RANGE BETWEEN INTERVAL 3599 SECOND PRECEDING AND CURRENT ROW
    ) AS orders_in_hour
FROM current_orders
WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL
QUALIFY orders_in_hour > 6
