SELECT 'high_value_orders' AS counter_name, NULL::VARCHAR AS customer_id, count(*) AS counter_value
FROM records WHERE total_amount > 4000
UNION ALL
SELECT 'missing_customer', NULL, count(*) FROM records WHERE customer_id IS NULL
UNION ALL
SELECT 'items_per_customer', customer_id, count(*) FROM order_lines GROUP BY customer_id
