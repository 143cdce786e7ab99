SELECT
    topic, kafka_partition, lag(kafka_offset) OVER in_order + 1 AS first_missing, kafka_offset - 1 AS last_missing,
    kafka_offset - lag(kafka_offset) OVER in_order - 1 AS missing_count,
    lag(arrived) OVER in_order AS before_ts, arrived AS after_ts
FROM (SELECT topic, kafka_partition, kafka_offset, min(kafka_ts) AS arrived FROM records GROUP BY ALL)
WINDOW in_order AS (PARTITION BY topic, kafka_partition ORDER BY kafka_offset)
QUALIFY missing_count > 0
