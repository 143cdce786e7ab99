SELECT
    batch_id, count(*) AS record_count, min(kafka_ts) AS first_arrival, max(kafka_ts) AS last_arrival,
    count(*) FILTER (batches > 1) AS shared_records,
    CASE WHEN in_gold THEN 'gold' WHEN in_silver THEN 'silver' ELSE 'waiting' END AS progress
FROM (SELECT *, count(DISTINCT batch_id) OVER (PARTITION BY topic, kafka_partition, kafka_offset) AS batches FROM records)
GROUP BY batch_id, in_gold, in_silver
