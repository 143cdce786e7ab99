WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY customer_id ORDER BY order_ts, order_id) AS order_no,
        row_number() OVER (PARTITION BY customer_id, payment_status ORDER BY order_ts, order_id) AS status_no,
        coalesce(lead(payment_status) OVER (PARTITION BY customer_id ORDER BY order_ts, order_id) = 'PAID', false)
            AS next_is_paid
    FROM current_orders
    WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL
)
SELECT
    customer_id, arg_min(order_id, order_no) AS first_order_id, min(order_ts) AS started_at, max(order_ts) AS ended_at,
    count(*) AS failed_count, count(DISTINCT payment_method) AS method_count, arg_max(next_is_paid, order_no) AS then_paid
FROM numbered
WHERE payment_status = 'FAILED'
GROUP BY customer_id, order_no - status_no
HAVING count(*) >= 3
