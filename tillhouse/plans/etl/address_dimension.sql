SELECT
    shipping_address, city, postal_code, country,
    CASE WHEN address IS NULL THEN 'not_asked' WHEN display_name IS NULL THEN 'not_found' ELSE 'found' END
        AS lookup_state,
    count(*) AS record_count
FROM records
LEFT JOIN geocoder_replies ON shipping_address = address
GROUP BY ALL
