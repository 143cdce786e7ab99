SELECT batch_id, order_id, order_ts, customer_id, product_id, quantity, usd AS total_amount_usd, city, postal_code, country
FROM order_lines
WHERE batch_id = (SELECT batch_id FROM records GROUP BY batch_id ORDER BY count(*) DESC, batch_id LIMIT 1)
