WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS digest_bits FROM pages
),
originals AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload) AS original FROM payloads
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    -- Base 32: one character of this alphabet for every five bits.
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || substr(digest_bits, i, 5))::INT] FOR i IN range(1, 160, 5)],
        ''
    ) AS payload_digest,
    CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(original, page_id) AS refers_to
FROM originals
