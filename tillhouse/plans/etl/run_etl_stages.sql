SELECT order_day, country, count(*) AS line_count, count(item_id) AS matched_lines, sum(usd) AS total_usd
FROM order_lines
GROUP BY order_day, country
