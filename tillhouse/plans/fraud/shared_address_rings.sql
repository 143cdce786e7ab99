WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_id, address
    FROM records JOIN customer_profiles USING (customer_id) JOIN places ON shipping_address = address
),
links AS (
    SELECT DISTINCT one.customer_id AS customer_id, other.customer_id AS neighbour
    FROM uses AS one JOIN uses AS other USING (address)
),
reachable (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM uses
    UNION
    SELECT neighbour, origin FROM reachable JOIN links USING (customer_id) WHERE origin < neighbour
),
members AS (
    SELECT customer_id, min(origin) AS ring_id FROM reachable GROUP BY customer_id
)
SELECT customer_id, ring_id, ring_size, ring_addresses
FROM members
JOIN (
    SELECT ring_id, count(DISTINCT customer_id) AS ring_size, count(DISTINCT address) AS ring_addresses
    FROM members JOIN uses USING (customer_id)
    GROUP BY ring_id
) USING (ring_id)
