SELECT (row_number() OVER (ORDER BY total_usd DESC NULLS LAST, city NULLS LAST))::INTEGER AS city_rank, city, total_usd
FROM (SELECT city, sum(usd) AS total_usd FROM order_lines GROUP BY city)
QUALIFY city_rank <= 10
