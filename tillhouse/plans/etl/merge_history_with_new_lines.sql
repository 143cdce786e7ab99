SELECT
    'legacy' AS origin, batch_id, order_id,
    CASE WHEN year(lenient_ts) > 0 AND strftime(lenient_ts, '%Y-%m-%d %H:%M:%S') = order_date THEN lenient_ts END
        AS order_ts,
    order_ts::DATE AS order_day, customer_id, product_id, quantity, total_amount_usd, NULL::VARCHAR AS message
FROM (SELECT *, try_strptime(order_date, '%Y-%m-%d %H:%M:%S') AS lenient_ts FROM legacy_lines)
UNION ALL
SELECT 'bronze', batch_id, order_id, order_ts, order_day, customer_id, product_id, quantity, usd, message
FROM order_lines
