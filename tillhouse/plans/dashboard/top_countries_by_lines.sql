SELECT (row_number() OVER (ORDER BY line_count DESC, country NULLS LAST))::INTEGER AS country_rank, country, line_count
FROM (SELECT country, count(*) AS line_count FROM order_lines GROUP BY country)
QUALIFY country_rank <= 10
