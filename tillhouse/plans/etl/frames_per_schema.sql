WITH headers AS (
    SELECT DISTINCT
        topic, kafka_partition, kafka_offset, make_timestamp(epoch_us(kafka_ts))::DATE AS arrival_day,
        CASE WHEN octet_length(frame) >= 5 AND hex(frame[1:1]) = '00' THEN ('0x' || hex(frame[2:5]))::BIGINT END
            AS schema_id
    FROM order_frames
)
SELECT
    arrival_day, schema_id, version_no, count(*) AS frame_count,
    count(*) / sum(count(*)) OVER (PARTITION BY arrival_day) AS day_share
FROM headers
LEFT JOIN schema_versions USING (schema_id)
GROUP BY arrival_day, schema_id, version_no
