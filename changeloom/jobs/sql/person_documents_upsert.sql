WITH tables AS (
    SELECT *
    FROM (
        SELECT *, unnest(['old', 'new']) AS state
        FROM (
            SELECT 'person' AS side, * FROM all_persons
            UNION ALL BY NAME SELECT 'link' AS side, * FROM all_links
            UNION ALL BY NAME SELECT 'address' AS side, * FROM all_addresses
        )
    )
    WHERE state = 'new' OR logged_at < TIMESTAMPTZ '2024-06-24 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY state, side, record_key ORDER BY place DESC) = 1
        AND is_event
),
lists AS (
    SELECT state, l.personid AS record_key, list(
        struct_pack(
            l.record_key, l.addressid, l.address_type, l.modified_by,
            a.street, a.house_number, a.zipcode, a.city, a.latitude
        ) ORDER BY l.record_key
    ) AS members
    FROM tables l JOIN tables a USING (state, record_key)
    WHERE l.side = 'link' AND a.side = 'address'
    GROUP BY state, l.personid
),
contents AS (
    SELECT state, record_key, struct_pack(
        personid, name, gender, birth_date, email, login_count, balance_cents, height_m, active,
        remarks, members := coalesce(members, [])
    ) AS content
    FROM tables LEFT JOIN lists USING (state, record_key)
    WHERE side = 'person' AND is_write
)
SELECT record_key,
    CASE WHEN o.content IS NULL THEN 'insert' WHEN n.content IS NULL THEN 'delete' ELSE 'update' END
        AS action,
    n.content.name AS name,
    [m.record_key FOR m IN n.content.members] AS address_keys
FROM (SELECT * FROM contents WHERE state = 'old') o
FULL JOIN (SELECT * FROM contents WHERE state = 'new') n USING (record_key)
WHERE o.content IS DISTINCT FROM n.content
