WITH address_lists AS (
    SELECT personid AS record_key, list(
        struct_pack(
            p.record_key, address_type, street, city,
            geocode := CASE WHEN g.place IS NOT NULL THEN struct_pack(g.latitude, g.longitude) END
        ) ORDER BY p.record_key
    ) AS addresses
    FROM live_pairs p LEFT JOIN live_geocodes g USING (record_key)
    GROUP BY personid
),
attribute_lists AS (
    SELECT personid AS record_key, list(struct_pack(name, value) ORDER BY name) AS attributes
    FROM winning_attributes
    GROUP BY personid
)
SELECT record_key, name, addresses, d.documents, attributes
FROM live_persons
LEFT JOIN address_lists USING (record_key)
LEFT JOIN attribute_lists USING (record_key)
LEFT JOIN attachment_lists d ON objectid = record_key AND objecttype = 'PERSON'
