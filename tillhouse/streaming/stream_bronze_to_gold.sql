SELECT
    batch_id, kafka_partition, kafka_offset, line_no::INTEGER AS line_no, order_id, order_ts, customer_id, product_id,
    quantity, product_name AS item_name, usd AS total_amount_usd, city, postal_code, country
FROM order_lines
