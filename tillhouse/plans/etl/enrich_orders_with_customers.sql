SELECT
    order_id, placed.customer_id, profile.customer_id IS NOT NULL AS is_registered, full_name, email, phone,
    (year(order_ts) - birth_year)::INTEGER AS customer_age, shipping_address = home_address AS ships_home
FROM current_orders AS placed
LEFT JOIN customer_profiles AS profile ON placed.customer_id = profile.customer_id
