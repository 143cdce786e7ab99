SELECT
    'P' || repeat('0', greatest(3 - length(product_no), 0)) || product_no AS item_id,
    product_name AS item_name,
    unit_price AS item_unit_price
FROM products
