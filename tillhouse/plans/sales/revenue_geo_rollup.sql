SELECT
    CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all' END AS geo_level, country, city,
    count(*) AS order_count, count(DISTINCT customer_id) AS customer_count, sum(usd) AS total_usd
FROM current_orders
GROUP BY ROLLUP (country, city)
HAVING count(*) > 0
