WITH items AS (
    SELECT
        order_id, order_date, customer_id, shipping_address, total_amount, payment_method, payment_status, order_status,
        product_id, quantity, count(*) AS copies
    FROM legacy_lines
    WHERE order_id IS NOT NULL
    GROUP BY ALL
),
whole_orders AS (
    SELECT
        * EXCLUDE (product_id, quantity, copies),
        list_reduce(list(copies), lambda a, b: gcd(a, b)) AS write_count,
        list(
            {item: {product_id: product_id, quantity: quantity}, copies: copies}
            ORDER BY product_id NULLS FIRST, quantity NULLS FIRST
        ) AS counted
    FROM items
    GROUP BY ALL
)
SELECT
    order_id, order_date, customer_id, shipping_address, total_amount,
    flatten(list_transform(counted, lambda entry: repeat([entry.item], entry.copies // write_count))) AS order_items,
    payment_method, payment_status, order_status, write_count
FROM whole_orders
