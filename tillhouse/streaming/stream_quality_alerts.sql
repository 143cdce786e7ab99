SELECT
    date_trunc('hour', kafka_ts) AS hour_start,
    count(*) AS record_count,
    count(*) FILTER (
        order_id IS NULL OR order_date IS NULL OR customer_id IS NULL OR shipping_address IS NULL OR total_amount IS NULL
    ) AS missing_count,
    count(order_id) - count(DISTINCT order_id) AS duplicate_count,
    count(*) FILTER (isnan(usd) OR usd <= 0 OR usd > 4000) AS outlier_count,
    10 * greatest(missing_count, duplicate_count, outlier_count) > record_count AS is_alert
FROM records
GROUP BY hour_start
