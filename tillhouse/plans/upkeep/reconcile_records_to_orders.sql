WITH marked AS (
    SELECT *, batch_id > min(batch_id) OVER (PARTITION BY topic, kafka_partition, kafka_offset) AS is_replay FROM records
),
classed AS (
    SELECT
        arrival_day, coalesce(len(order_items), 0) AS items,
        CASE
            WHEN is_replay THEN 'replayed'
            WHEN order_id IS NULL THEN 'unidentified'
            WHEN row_number() OVER (
                PARTITION BY order_id, is_replay ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC, batch_id DESC
            ) > 1 THEN 'superseded'
            ELSE 'current'
        END AS kind
    FROM marked
)
SELECT
    arrival_day,
    count(*) AS record_count,
    count(*) FILTER (kind = 'replayed') AS replayed_count,
    count(*) FILTER (kind = 'unidentified') AS unidentified_count,
    count(*) FILTER (kind = 'superseded') AS superseded_count,
    count(*) FILTER (kind = 'current') AS current_count,
    count(*) FILTER (kind = 'current' AND items = 0) AS itemless_orders,
    coalesce(sum(items) FILTER (kind = 'current'), 0)::BIGINT AS current_lines
FROM classed
GROUP BY arrival_day
