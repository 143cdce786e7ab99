SELECT
    batch_id, kafka_partition, kafka_offset, order_id, payment_method, fetched_at AS quoted_at, quoted_rate,
    total_amount * quoted_rate AS order_usd
FROM records
LEFT JOIN quotes
    ON coin = lower(payment_method) AND quoted_rate IS NOT NULL AND fetched_at BETWEEN kafka_ts - INTERVAL 2 HOUR AND kafka_ts
WHERE payment_method IN ('BITCOIN', 'ETHEREUM', 'DOGECOIN')
QUALIFY row_number() OVER (PARTITION BY batch_id, kafka_partition, kafka_offset ORDER BY fetched_at DESC, reply_id DESC) = 1
