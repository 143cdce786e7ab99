WITH gold AS (
    SELECT customer_id, order_day, order_hour, payment_method, usd, city, country FROM order_lines
    UNION ALL
    SELECT
        customer_id,
        CASE WHEN year(lenient_ts) > 0 AND strftime(lenient_ts, '%Y-%m-%d %H:%M:%S') = order_date THEN lenient_ts::DATE END,
        NULL,
        payment_method,
        total_amount_usd,
        CASE WHEN place IS NOT NULL THEN place[1] WHEN shipping_address IS NOT NULL THEN 'Unknown' END,
        CASE WHEN place IS NOT NULL THEN place[3] WHEN shipping_address IS NOT NULL THEN 'Unknown' END
    FROM (SELECT *, try_strptime(order_date, '%Y-%m-%d %H:%M:%S') AS lenient_ts FROM legacy_lines)
    LEFT JOIN places ON shipping_address = address
)
SELECT 'fraud' AS report, NULL::VARCHAR AS label, order_hour AS period_start, count(*)::DOUBLE AS figure
FROM (SELECT order_hour FROM gold WHERE order_hour IS NOT NULL GROUP BY customer_id, order_hour HAVING count(*) > 6)
GROUP BY order_hour
UNION ALL
SELECT
    'segment', CASE WHEN own_lines > 3500 THEN 'VIP' WHEN own_lines > 900 THEN 'Regular' ELSE 'Normal' END AS segment,
    NULL, sum(own_lines)
FROM (SELECT count(*) AS own_lines FROM gold GROUP BY customer_id)
GROUP BY segment
UNION ALL
(SELECT 'city', city, NULL, sum(usd) FROM gold GROUP BY city ORDER BY 4 DESC NULLS LAST, 2 NULLS LAST LIMIT 10)
UNION ALL
(SELECT 'country', country, NULL, count(*) FROM gold GROUP BY country ORDER BY 4 DESC, 2 NULLS LAST LIMIT 10)
UNION ALL
SELECT 'method', payment_method, order_day::TIMESTAMP, sum(usd) FROM gold GROUP BY payment_method, order_day
