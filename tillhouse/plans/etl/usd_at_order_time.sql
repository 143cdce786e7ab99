SELECT order_id, payment_method, fetched_at AS quoted_at, quoted_rate, total_amount * quoted_rate AS usd_then, usd AS usd_now
FROM current_orders
LEFT JOIN quotes ON coin = lower(payment_method) AND quoted_rate IS NOT NULL AND fetched_at <= order_ts
WHERE crypto_currency IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC, reply_id DESC) = 1
