SELECT
    topic, kafka_partition, kafka_offset, make_timestamp(epoch_us(kafka_ts)) AS kafka_ts, timestamp_type,
    decode(record_key) AS record_key,
    CASE WHEN octet_length(frame) >= 5 THEN ('0x' || hex(frame[2:5]))::BIGINT END AS schema_id,
    CASE WHEN octet_length(frame) >= 5 THEN frame[6:] END AS payload
FROM order_frames
