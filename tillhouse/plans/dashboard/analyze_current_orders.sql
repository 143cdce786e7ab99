SELECT 'fraud' AS report, NULL::VARCHAR AS label, order_hour AS period_start, count(*)::DOUBLE AS figure
FROM (SELECT order_hour FROM current_orders GROUP BY customer_id, order_hour HAVING count(order_ts) > 6)
GROUP BY order_hour
UNION ALL
SELECT
    'segment', CASE WHEN own_orders > 3500 THEN 'VIP' WHEN own_orders > 900 THEN 'Regular' ELSE 'Normal' END AS segment,
    NULL, sum(own_orders)
FROM (SELECT count(*) AS own_orders FROM current_orders GROUP BY customer_id)
GROUP BY segment
UNION ALL
(SELECT 'city', city, NULL, sum(usd) FROM current_orders GROUP BY 2 ORDER BY 4 DESC NULLS LAST, 2 NULLS LAST LIMIT 10)
UNION ALL
(SELECT 'country', country, NULL, count(*) FROM current_orders GROUP BY 2 ORDER BY 4 DESC, 2 NULLS LAST LIMIT 10)
UNION ALL
SELECT 'method', payment_method, order_day::TIMESTAMP, sum(usd) FROM current_orders GROUP BY payment_method, order_day
