SELECT
    order_id, count(*) AS record_count, count(DISTINCT (topic, kafka_partition, kafka_offset)) AS position_count,
    count(DISTINCT parsed_value) AS content_count,
    CASE WHEN content_count > 1 THEN 'changed' WHEN position_count > 1 THEN 'resent' ELSE 'replayed' END AS cause,
    min(kafka_ts) AS first_seen, max(kafka_ts) AS last_seen
FROM records
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(*) > 1
