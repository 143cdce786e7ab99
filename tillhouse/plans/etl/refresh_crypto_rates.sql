WITH latest AS (
    SELECT * FROM quotes
    WHERE quoted_rate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY coin ORDER BY fetched_at DESC, reply_id DESC) = 1
)
SELECT
    crypto_currency, coalesce(quoted_rate, usd_rate) AS usd_rate, fetched_at,
    (SELECT count(*) FROM quotes WHERE quotes.coin = lower(crypto_currency) AND quotes.quoted_rate IS NULL)
        AS failed_replies
FROM crypto_rates
LEFT JOIN latest ON coin = lower(crypto_currency)
