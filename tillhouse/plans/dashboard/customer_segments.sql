SELECT
    customer_id, count(*) AS line_count,
    CASE WHEN count(*) > 3500 THEN 'VIP' WHEN count(*) > 900 THEN 'Regular' ELSE 'Normal' END AS segment
FROM order_lines
GROUP BY customer_id
