WITH calendar AS (
    SELECT unnest(generate_series(date_trunc('hour', min(kafka_ts)), max(kafka_ts), INTERVAL 1 HOUR)) AS hour_start
    FROM records
),
hours AS (
    SELECT hour_start, count(kafka_ts) AS record_count
    FROM calendar LEFT JOIN records ON date_trunc('hour', kafka_ts) = hour_start
    GROUP BY hour_start
)
SELECT
    hour_start, record_count,
    (median(record_count) OVER (
        PARTITION BY hour(hour_start) ORDER BY hour_start ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    ))::BIGINT AS usual_count,
    CASE WHEN record_count > 3 * usual_count THEN 'surge' WHEN 3 * record_count < usual_count THEN 'drop' ELSE 'normal' END
        AS volume_state
FROM hours
QUALIFY row_number() OVER (ORDER BY hour_start) > 168
