WITH classed AS (
    SELECT arrival_day, 'payment_method' AS field_name,
        CASE WHEN payment_method NOT IN (
            'CASH', 'CREDIT CARD', 'DEBIT CARD', 'PAYPAL', 'VENMO', 'ZELLE', 'BITCOIN', 'ETHEREUM', 'DOGECOIN'
        ) THEN '?' ELSE payment_method END AS class
    FROM records
    UNION ALL
    SELECT arrival_day, 'payment_status',
        CASE WHEN payment_status NOT IN ('PAID', 'PENDING', 'FAILED') THEN '?' ELSE payment_status END
    FROM records
    UNION ALL
    SELECT arrival_day, 'order_status',
        CASE WHEN order_status NOT IN ('PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED') THEN '?' ELSE order_status END
    FROM records
    UNION ALL
    SELECT arrival_day, 'total_amount', [total_amount > step FOR step IN [0, 1, 10, 100, 1000, 10000]]::VARCHAR
    FROM records
    UNION ALL
    SELECT arrival_day, 'order_items', [coalesce(len(order_items), 0) > step FOR step IN [0, 1, 2, 3, 5, 10]]::VARCHAR
    FROM records
),
compared AS (
    SELECT
        day, field_name, count(*) FILTER (arrival_day = day) AS today, count(*) FILTER (arrival_day < day) AS earlier,
        (today + 0.5::DOUBLE) / sum(today + 0.5::DOUBLE) OVER (PARTITION BY day, field_name) AS share_today,
        (earlier + 0.5::DOUBLE) / sum(earlier + 0.5::DOUBLE) OVER (PARTITION BY day, field_name) AS share_earlier
    FROM (SELECT DISTINCT arrival_day AS day FROM records)
    JOIN classed ON arrival_day BETWEEN day - 7 AND day
    GROUP BY day, field_name, class
)
SELECT
    day AS arrival_day, field_name, sum(today)::BIGINT AS record_count, sum(earlier)::BIGINT AS compared_records,
    sum((share_today - share_earlier) * ln(share_today / share_earlier)) AS stability_index,
    stability_index > 0.25 AS has_drifted
FROM compared
GROUP BY day, field_name
HAVING sum(earlier) > 0
