SELECT
    CASE WHEN own_lines > 3500 THEN 'VIP' WHEN own_lines > 900 THEN 'Regular' ELSE 'Normal' END AS segment,
    count(*) AS customer_count,
    sum(own_lines)::BIGINT AS line_count,
    sum(own_lines) / (SELECT count(*) FROM order_lines) AS line_share
FROM (SELECT count(*) AS own_lines FROM order_lines GROUP BY customer_id)
GROUP BY segment
