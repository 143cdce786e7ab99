WITH starts AS (
    SELECT * FROM records
    WHERE order_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY order_id ORDER BY kafka_ts, kafka_partition, kafka_offset, batch_id)
    QUALIFY row_number() OVER in_order = 1
        OR payment_status IS DISTINCT FROM lag(payment_status) OVER in_order
        OR order_status IS DISTINCT FROM lag(order_status) OVER in_order
)
SELECT
    order_id, (row_number() OVER states)::INTEGER AS state_no, payment_status, order_status, kafka_ts AS valid_from,
    lead(kafka_ts) OVER states AS valid_to, lead(kafka_ts) OVER states IS NULL AS is_current
FROM starts
WINDOW states AS (PARTITION BY order_id ORDER BY kafka_ts, kafka_partition, kafka_offset, batch_id)
