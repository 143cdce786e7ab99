SELECT
    batch_id, order_id, order_ts, order_day, customer_id, shipping_address, total_amount, payment_method,
    payment_status, order_status, product_id, quantity, item_id, product_name AS item_name,
    unit_price AS item_unit_price, crypto_currency, rate AS usd_rate, usd AS total_amount_usd, message
FROM order_lines
