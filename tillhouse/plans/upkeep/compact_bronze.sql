SELECT batch_id, topic, kafka_partition, kafka_offset, kafka_ts, arrival_day, timestamp_type, record_key, parsed_value.*
FROM records
QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY batch_id) = 1
