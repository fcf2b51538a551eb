WITH texts AS (
    SELECT 'person' AS side, record_key, primary_key, MAP {'name': name, 'email': email} AS texts
    FROM maskable_persons WHERE NOT tombstone
    UNION ALL
    SELECT 'address', record_key, primary_key,
        MAP {'street': street, 'zipcode': zipcode, 'city': city}
    FROM maskable_addresses WHERE NOT tombstone
),
masks AS (
    SELECT side, record_key, [
        CASE
            WHEN c = primary_key THEN texts[c]
            ELSE repeat('x', length(regexp_replace(texts[c], '[\x{10000}-\x{10FFFF}]', 'xx', 'g')))
        END
        FOR c IN map_keys(texts)
    ] AS masked
    FROM texts
),
lists AS (
    SELECT personid, list(
        struct_pack(
            record_key, address_type, street := masked[1], zipcode := masked[2], city := masked[3]
        ) ORDER BY record_key
    ) AS addresses
    FROM latest_links JOIN masks USING (record_key)
    WHERE is_event AND side = 'address'
    GROUP BY personid
)
SELECT record_key, masked[1] AS name, masked[2] AS email, addresses
FROM masks LEFT JOIN lists ON personid = record_key
WHERE side = 'person'
