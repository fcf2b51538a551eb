SELECT record_key, g.place IS NOT NULL AS matched, street, house_number, city,
    CASE WHEN matched THEN g.zipcode ELSE a.zipcode END AS zipcode,
    CASE WHEN matched THEN g.latitude ELSE a.latitude END AS latitude,
    longitude
FROM live_addresses a LEFT JOIN live_geocodes g USING (record_key)
