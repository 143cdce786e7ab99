SELECT batch_id, topic, kafka_partition, kafka_offset, kafka_ts, order_id, total_amount
FROM records
WHERE NOT in_silver
