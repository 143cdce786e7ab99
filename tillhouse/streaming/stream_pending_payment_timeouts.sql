WITH pending AS (
    SELECT order_id, customer_id, kafka_ts AS pending_since, kafka_ts + INTERVAL 24 HOUR AS deadline
    FROM records
    WHERE order_id IS NOT NULL AND payment_status = 'PENDING'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY kafka_ts, kafka_partition, kafka_offset, batch_id) = 1
)
SELECT pending.*, min(kafka_ts) AS settled_at
FROM pending
LEFT JOIN records
    ON pending.order_id = records.order_id AND payment_status IN ('PAID', 'FAILED') AND kafka_ts >= pending_since
WHERE deadline < (SELECT max(kafka_ts) FROM records)
GROUP BY ALL
HAVING settled_at IS NULL OR settled_at > deadline
