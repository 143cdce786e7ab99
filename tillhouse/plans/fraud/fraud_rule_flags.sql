SELECT
    order_id, customer_id, order_ts, usd AS order_usd,
    coalesce(usd > 4000 AND NOT isnan(usd), false) AS high_value,
    customer_id IS NOT NULL AND order_ts IS NOT NULL AND count(*) OVER (PARTITION BY customer_id, order_hour) > 6
        AS frequent,
    coalesce(shipping_address <> home_address, false) AS away_from_home
FROM current_orders
LEFT JOIN customer_profiles USING (customer_id)
QUALIFY high_value OR frequent OR away_from_home
