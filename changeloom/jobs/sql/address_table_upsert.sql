WITH stored AS (
    SELECT * FROM all_addresses
    WHERE logged_at < TIMESTAMPTZ '2024-06-24 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY place DESC) = 1 AND is_write
)
SELECT record_key,
    CASE
        WHEN s.place IS NULL THEN 'insert'
        WHEN a.place IS NULL THEN 'delete'
        WHEN a.place = s.place THEN 'keep'
        ELSE 'update'
    END AS action,
    a.addressid, a.street, a.house_number, a.zipcode, a.city, a.latitude, a.modified_by
FROM live_addresses a FULL JOIN stored s USING (record_key)
