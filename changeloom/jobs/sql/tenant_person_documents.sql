WITH merged AS (
    SELECT tenant, deployment, record_key, map_concat(a.cells, l.cells) AS cells
    FROM latest_records l JOIN latest_records a USING (tenant, deployment, record_key)
    WHERE l.replica_of = 'PERSONADDRESS' AND a.replica_of = 'ADDRESS' AND l.is_event AND a.is_event
),
lists AS (
    SELECT tenant, deployment, cells['personid'].Value AS record_key, list(
        struct_pack(
            m.record_key,
            address_type := cells['address_type'].Value,
            house_number := cells['house_number'].Value,
            city := cells['city'].Value,
            modified_by := cells['modified_by'].Value
        ) ORDER BY m.record_key
    ) AS addresses
    FROM merged m
    GROUP BY ALL
)
SELECT tenant, deployment, record_key, cells['name'].Value AS name, addresses
FROM live_records LEFT JOIN lists USING (tenant, deployment, record_key)
WHERE replica_of = 'PERSON'
