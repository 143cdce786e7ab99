SELECT
    batch_id, kafka_partition, kafka_offset, order_id,
    concat_ws(
        ',',
        if(replace(order_id, ' ', '') <> '', NULL, 'order_id'),
        if(replace(customer_id, ' ', '') <> '', NULL, 'customer_id'),
        if(replace(shipping_address, ' ', '') <> '', NULL, 'shipping_address'),
        if(order_ts IS NOT NULL, NULL, 'order_date'),
        if(isfinite(total_amount) AND total_amount > 0, NULL, 'total_amount'),
        if(
            len(order_items) > 0
                AND len(list_filter(order_items, lambda item: item.product_id <> '' AND item.quantity >= 1)) = len(order_items),
            NULL, 'order_items'
        ),
        if(
            payment_method IN (
                'CASH', 'CREDIT CARD', 'DEBIT CARD', 'PAYPAL', 'VENMO', 'ZELLE', 'BITCOIN', 'ETHEREUM', 'DOGECOIN'
            ),
            NULL, 'payment_method'
        ),
        if(payment_status IN ('PAID', 'PENDING', 'FAILED'), NULL, 'payment_status'),
        if(order_status IN ('PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED'), NULL, 'order_status')
    ) AS reasons
FROM records
WHERE reasons <> ''
