SELECT
    customer_id, shipping_address, resident_count, count(*) AS order_count, sum(usd) AS total_usd,
    count(*) / all_orders AS order_share
FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS all_orders FROM current_orders)
JOIN customer_profiles USING (customer_id)
JOIN (
    SELECT home_address AS shipping_address, count(*) AS resident_count FROM customer_profiles GROUP BY home_address
) USING (shipping_address)
WHERE shipping_address IS DISTINCT FROM home_address
GROUP BY customer_id, shipping_address, resident_count, all_orders
