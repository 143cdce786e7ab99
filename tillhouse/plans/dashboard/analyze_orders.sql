SELECT 'fraud' AS report, NULL::VARCHAR AS label, order_hour AS period_start, count(*)::DOUBLE AS figure
FROM (SELECT order_hour FROM order_lines WHERE order_ts IS NOT NULL GROUP BY customer_id, order_hour HAVING count(*) > 6)
GROUP BY order_hour
UNION ALL
SELECT
    'segment', CASE WHEN own_lines > 3500 THEN 'VIP' WHEN own_lines > 900 THEN 'Regular' ELSE 'Normal' END AS segment,
    NULL, sum(own_lines)
FROM (SELECT count(*) AS own_lines FROM order_lines GROUP BY customer_id)
GROUP BY segment
UNION ALL
(SELECT 'city', city, NULL, sum(usd) FROM order_lines GROUP BY city ORDER BY 4 DESC NULLS LAST, 2 NULLS LAST LIMIT 10)
UNION ALL
(SELECT 'country', country, NULL, count(*) FROM order_lines GROUP BY country ORDER BY 4 DESC, 2 NULLS LAST LIMIT 10)
UNION ALL
SELECT 'method', payment_method, order_day::TIMESTAMP, sum(usd) FROM order_lines GROUP BY payment_method, order_day
