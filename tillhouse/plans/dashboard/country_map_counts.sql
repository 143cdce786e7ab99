SELECT country_name, continent, line_count
FROM map_countries
LEFT JOIN (
    SELECT country, count(*) AS line_count FROM order_lines GROUP BY country
    ORDER BY line_count DESC, country NULLS LAST LIMIT 10
) ON country_name = country
