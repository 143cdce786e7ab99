SELECT
    customer_id, count(*) AS flagged_hours, min(order_hour) AS first_hour, max(order_hour) AS latest_hour,
    max(line_count) AS peak_lines, full_name, email, phone
FROM (
    SELECT customer_id, order_hour, count(*) AS line_count FROM order_lines WHERE order_ts IS NOT NULL GROUP BY ALL
)
LEFT JOIN customer_profiles USING (customer_id)
WHERE line_count > 6
GROUP BY ALL
