SELECT
    batch_id, order_id, order_date,
    CASE WHEN year(lenient_ts) > 0 AND strftime(lenient_ts, '%Y-%m-%d %H:%M:%S') = order_date THEN lenient_ts::DATE END
        AS order_day,
    legacy.* EXCLUDE (batch_id, order_id, order_date, lenient_ts),
    CASE WHEN place IS NOT NULL THEN place[1] WHEN shipping_address IS NOT NULL THEN 'Unknown' END AS city,
    CASE WHEN place IS NOT NULL THEN place[2] WHEN shipping_address IS NOT NULL THEN 'Unknown' END AS postal_code,
    CASE WHEN place IS NOT NULL THEN place[3] WHEN shipping_address IS NOT NULL THEN 'Unknown' END AS country
FROM (SELECT *, try_strptime(order_date, '%Y-%m-%d %H:%M:%S') AS lenient_ts FROM legacy_lines) AS legacy
LEFT JOIN places ON shipping_address = address
