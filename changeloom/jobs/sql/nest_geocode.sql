SELECT record_key,
    CASE
        WHEN g.place IS NULL THEN 'plain'
        WHEN g.addressid IS NULL THEN 'nested'
        ELSE 'replaced'
    END AS outcome,
    CASE WHEN outcome = 'replaced' THEN g.addressid ELSE a.addressid END AS addressid,
    CASE WHEN outcome <> 'replaced' THEN a.street END AS street,
    CASE WHEN outcome = 'replaced' THEN g.zipcode ELSE a.zipcode END AS zipcode,
    CASE WHEN outcome = 'replaced' THEN g.latitude END AS latitude,
    CASE WHEN outcome = 'replaced' THEN g.longitude END AS longitude,
    CASE WHEN outcome = 'nested' THEN struct_pack(g.zipcode, g.latitude, g.longitude) END AS geocode
FROM live_addresses a LEFT JOIN live_geocodes g USING (record_key)
WHERE a.latitude IS NULL
