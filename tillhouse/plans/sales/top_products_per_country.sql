SELECT
    country, (row_number() OVER (PARTITION BY country ORDER BY unit_count DESC, product_id))::INTEGER AS product_rank,
    product_id, product_name, unit_count
FROM (
    SELECT country, product_id, product_name, sum(quantity)::BIGINT AS unit_count
    FROM order_lines
    WHERE is_latest AND item_id IS NOT NULL AND quantity > 0
    GROUP BY country, product_id, product_name
)
QUALIFY product_rank <= 10
