SELECT parsed_value.*, min(kafka_ts) OVER (PARTITION BY order_id) AS first_seen, kafka_ts AS last_seen
FROM records
QUALIFY is_latest
