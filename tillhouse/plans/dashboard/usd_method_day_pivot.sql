SELECT
    order_day,
    sum(usd) FILTER (payment_method = 'CASH') AS cash,
    sum(usd) FILTER (payment_method = 'CREDIT CARD') AS credit_card,
    sum(usd) FILTER (payment_method = 'DEBIT CARD') AS debit_card,
    sum(usd) FILTER (payment_method = 'PAYPAL') AS paypal,
    sum(usd) FILTER (payment_method = 'VENMO') AS venmo,
    sum(usd) FILTER (payment_method = 'ZELLE') AS zelle,
    sum(usd) FILTER (payment_method = 'BITCOIN') AS bitcoin,
    sum(usd) FILTER (payment_method = 'ETHEREUM') AS ethereum,
    sum(usd) FILTER (payment_method = 'DOGECOIN') AS dogecoin,
    sum(usd) FILTER (payment_method IS NULL OR payment_method NOT IN (
        'CASH', 'CREDIT CARD', 'DEBIT CARD', 'PAYPAL', 'VENMO', 'ZELLE', 'BITCOIN', 'ETHEREUM', 'DOGECOIN'
    )) AS other_methods
FROM order_lines
GROUP BY order_day
