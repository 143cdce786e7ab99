SELECT * EXCLUDE (lenient_ts) REPLACE (
    CASE WHEN year(lenient_ts) > 0 AND strftime(lenient_ts, '%Y-%m-%d %H:%M:%S') = order_date THEN lenient_ts::DATE END
        AS order_date
)
FROM (SELECT *, try_strptime(order_date, '%Y-%m-%d %H:%M:%S') AS lenient_ts FROM legacy_lines)
