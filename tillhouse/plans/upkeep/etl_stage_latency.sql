SELECT
    arrived::DATE AS arrival_day, stage_no, count(finished) AS finished_batches,
    count(*) - count(finished) AS waiting_batches,
    avg(date_diff('second', arrived, finished)) AS mean_seconds,
    max(date_diff('second', arrived, finished)) AS max_seconds
FROM (SELECT batch_id, max(kafka_ts) AS arrived, unnest([1, 2]) AS stage_no FROM records GROUP BY batch_id)
LEFT JOIN (
    SELECT batch_id, stage_no, make_timestamp(epoch_us(min(finished_at))) AS finished FROM processed_batches GROUP BY ALL
) USING (batch_id, stage_no)
GROUP BY ALL
