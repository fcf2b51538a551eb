WITH tables AS (
    SELECT *
    FROM (
        SELECT *,
            unnest([make_timestamptz(2024, m, 1, 0, 0, 0, 'UTC') FOR m IN range(2, 8)]) AS as_of
        FROM (
            SELECT 'person' AS side, * FROM all_persons
            UNION ALL BY NAME SELECT 'link' AS side, * FROM all_links
            UNION ALL BY NAME SELECT 'address' AS side, * FROM all_addresses
        )
    )
    WHERE logged_at < as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, side, record_key ORDER BY place DESC) = 1
        AND is_write
),
lists AS (
    SELECT as_of, l.personid AS record_key,
        list(struct_pack(l.record_key, l.address_type, a.street, a.city) ORDER BY l.record_key)
            AS addresses
    FROM tables l JOIN tables a USING (as_of, record_key)
    WHERE l.side = 'link' AND a.side = 'address'
    GROUP BY as_of, l.personid
)
SELECT as_of, record_key, name, addresses
FROM tables LEFT JOIN lists USING (as_of, record_key)
WHERE side = 'person'
