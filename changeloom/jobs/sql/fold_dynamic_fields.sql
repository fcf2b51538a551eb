WITH parents AS (
    SELECT * FROM live_records WHERE replica_of = 'PERSON'
),
offered AS (
    SELECT tenant, deployment, record_key, [-1] AS place, unnest(map_keys(cells)) AS field,
        unnest(map_values(cells)) AS cell
    FROM parents
    UNION ALL
    SELECT tenant, deployment, cells['personid'].Value, place, lower(cells['role'].Value),
        cells['since']
    FROM live_records WHERE replica_of = 'league-TEAMMEMBER'
),
winning AS (
    SELECT * FROM offered WHERE field IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tenant, deployment, record_key, field ORDER BY place DESC) = 1
),
folded AS (
    SELECT tenant, deployment, record_key,
        list(struct_pack(name := field, type := cell.Type, value := cell.Value) ORDER BY field) AS fields
    FROM winning GROUP BY ALL
)
SELECT tenant, deployment, record_key, coalesce(fields, []) AS fields
FROM parents LEFT JOIN folded USING (tenant, deployment, record_key)
