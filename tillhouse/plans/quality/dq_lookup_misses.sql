SELECT lookup_name, missed_value, count(*) AS record_count, min(kafka_ts) AS first_seen, max(kafka_ts) AS last_seen
FROM (
    SELECT 'product' AS lookup_name, product_id AS missed_value, kafka_ts FROM order_lines
    WHERE item_id IS NULL
    GROUP BY batch_id, kafka_partition, kafka_offset, kafka_ts, product_id
    UNION ALL
    SELECT 'customer', customer_id, kafka_ts FROM records ANTI JOIN customer_profiles USING (customer_id)
    UNION ALL
    SELECT 'address', shipping_address, kafka_ts FROM records ANTI JOIN places ON shipping_address = address
)
WHERE missed_value IS NOT NULL
GROUP BY lookup_name, missed_value
