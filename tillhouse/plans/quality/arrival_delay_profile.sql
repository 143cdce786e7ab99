WITH delays AS (
    SELECT arrival_day, date_diff('second', order_ts, date_trunc('second', kafka_ts)) AS delay
    FROM records
    WHERE order_ts IS NOT NULL
),
ranked AS (
    SELECT
        *, count(*) OVER (PARTITION BY arrival_day ORDER BY delay) AS at_or_below,
        count(*) OVER (PARTITION BY arrival_day) AS day_count
    FROM delays
)
SELECT
    arrival_day, count(*) AS record_count, count(*) FILTER (delay < 0) AS early_count,
    count(*) FILTER (delay > 3600) AS late_count,
    min(delay) FILTER (at_or_below * 100 >= day_count * 50) AS median_delay,
    min(delay) FILTER (at_or_below * 100 >= day_count * 95) AS p95_delay,
    max(delay) AS max_delay
FROM ranked
GROUP BY arrival_day
