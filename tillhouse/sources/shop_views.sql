-- The views that the jobs' plain SQL statements share. All times are UTC without a zone.
WITH places AS (
    SELECT address, list_slice(pieces, greatest(len(pieces) - 2, 1), len(pieces)) AS place
    FROM (SELECT address, string_split(display_name, ', ') AS pieces FROM geocoder_replies)
    WHERE pieces IS NOT NULL
),
catalog AS (
    SELECT *
    FROM (SELECT 'P' || repeat('0', greatest(3 - length(product_no), 0)) || product_no AS product_id, * FROM products)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_no) = 1
),
stored AS (
    SELECT
        batch_id, topic, kafka_partition, kafka_offset, timestamp_type, record_key, parsed_value, parsed_value.*,
        make_timestamp(epoch_us(kafka_ts)) AS kafka_ts,
        try_strptime(parsed_value.order_date, '%Y-%m-%d %H:%M:%S') AS lenient_ts
    FROM bronze_orders
),
records AS (
    SELECT
        stored.*,
        kafka_ts::DATE AS arrival_day,
        CASE WHEN year(lenient_ts) > 0 AND strftime(lenient_ts, '%Y-%m-%d %H:%M:%S') = order_date THEN lenient_ts END
            AS order_ts,
        order_ts::DATE AS order_day,
        date_trunc('hour', order_ts) AS order_hour,
        crypto_currency,
        CASE WHEN NOT isnan(usd_rate) THEN usd_rate ELSE 1 END AS rate,
        total_amount * rate AS usd,
        CASE WHEN place IS NOT NULL THEN place[1] WHEN shipping_address IS NOT NULL THEN 'Unknown' END AS city,
        CASE WHEN place IS NOT NULL THEN place[2] WHEN shipping_address IS NOT NULL THEN 'Unknown' END AS postal_code,
        CASE WHEN place IS NOT NULL THEN place[3] WHEN shipping_address IS NOT NULL THEN 'Unknown' END AS country,
        batch_id IN (SELECT batch_id FROM processed_batches WHERE stage_no = 1) AS in_silver,
        batch_id IN (SELECT batch_id FROM processed_batches WHERE stage_no = 2) AS in_gold,
        order_id IS NOT NULL AND row_number() OVER (
            PARTITION BY order_id ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC, batch_id DESC
        ) = 1 AS is_latest
    FROM stored
    LEFT JOIN crypto_rates ON payment_method = crypto_currency
    LEFT JOIN places ON shipping_address = address
),
current_orders AS (
    SELECT * FROM records WHERE is_latest
),
order_lines AS (
    SELECT
        exploded.*, item.product_id AS product_id, item.quantity AS quantity,
        catalog.product_id AS item_id, product_name, unit_price, category
    FROM (SELECT *, unnest(order_items) AS item, generate_subscripts(order_items, 1) AS line_no FROM records) AS exploded
    LEFT JOIN catalog ON item.product_id = catalog.product_id
),
verdicts AS (
    SELECT order_id, is_fraud
    FROM fraud_reviews
    WHERE is_fraud IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY reviewed_at DESC, review_id DESC) = 1
),
quotes AS (
    SELECT
        reply_id, coin, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
        CASE WHEN json_type(price) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN price::DOUBLE END AS quoted_rate
    FROM (
        SELECT
            *,
            json_extract(CASE WHEN http_status = 200 AND json_valid(reply_body) THEN reply_body END, '/' || coin || '/usd')
                AS price
        FROM rate_replies
    )
)
