WITH fields AS (
    -- is_blank is null where the field is null.
    SELECT arrival_day, unnest([
        {field_name: 'order_id', is_blank: replace(order_id, ' ', '') = ''},
        {field_name: 'order_date', is_blank: replace(order_date, ' ', '') = ''},
        {field_name: 'customer_id', is_blank: replace(customer_id, ' ', '') = ''},
        {field_name: 'shipping_address', is_blank: replace(shipping_address, ' ', '') = ''},
        {field_name: 'total_amount', is_blank: isnan(total_amount)},
        {field_name: 'order_items', is_blank: len(order_items) = 0},
        {field_name: 'payment_method', is_blank: replace(payment_method, ' ', '') = ''},
        {field_name: 'payment_status', is_blank: replace(payment_status, ' ', '') = ''},
        {field_name: 'order_status', is_blank: replace(order_status, ' ', '') = ''},
        {field_name: 'message', is_blank: replace(message, ' ', '') = ''}
    ], recursive := true)
    FROM records
)
SELECT
    arrival_day, field_name, count(*) AS record_count, count(*) FILTER (is_blank IS NULL) AS null_count,
    count(*) FILTER (is_blank) AS blank_count, (null_count + blank_count) / record_count AS missing_share
FROM fields
GROUP BY arrival_day, field_name
