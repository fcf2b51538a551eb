WITH joined AS (
    SELECT tenant, deployment, record_key, l.cells AS link, a.cells AS address,
        map_concat(a.cells, l.cells) AS merged
    FROM live_records l JOIN live_records a USING (tenant, deployment, record_key)
    WHERE l.replica_of = 'PERSONADDRESS' AND a.replica_of = 'ADDRESS'
)
SELECT tenant, deployment, record_key, column_name,
    CASE WHEN map_contains(link, column_name) THEN 'link' ELSE 'address' END AS origin,
    merged[column_name].Type AS column_type,
    merged[column_name].Value AS value_text,
    map_contains(address, column_name) AND address[column_name].Value IS DISTINCT FROM value_text
        AS conflict
FROM (SELECT *, unnest(map_keys(merged)) AS column_name FROM joined)
