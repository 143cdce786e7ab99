SELECT order_id, total_amount, sum(quantity * unit_price) AS catalog_total, total_amount - catalog_total AS difference
FROM order_lines
WHERE is_latest AND crypto_currency IS NULL AND isfinite(total_amount)
GROUP BY order_id, total_amount
HAVING count(*) = count(*) FILTER (quantity IS NOT NULL AND isfinite(unit_price)) AND abs(difference) > 0.005
