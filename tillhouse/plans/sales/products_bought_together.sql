WITH baskets AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS holders
    FROM (SELECT DISTINCT order_id, product_id FROM order_lines WHERE is_latest AND product_id IS NOT NULL)
)
SELECT
    a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_count, a.holders AS count_a,
    b.holders AS count_b, count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.holders * b.holders) AS lift
FROM baskets AS a
JOIN baskets AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holders, b.holders
HAVING count(*) >= 5
