WITH paired AS (
    SELECT tenant, replica_of AS name FROM decoded WHERE deployment = 'production'
    INTERSECT
    SELECT tenant, replica_of FROM decoded WHERE deployment = 'develop'
),
replicas AS (
    SELECT * FROM live_records SEMI JOIN paired USING (tenant, name) WHERE kind = 'replication'
),
compared AS (
    SELECT tenant, name, record_key,
        CASE
            WHEN d.cells IS NULL THEN 'only_production'
            WHEN p.cells IS NULL THEN 'only_develop'
            ELSE 'changed'
        END AS status,
        CASE WHEN status = 'changed' THEN [
            c FOR c IN list_sort(list_distinct(map_keys(p.cells) || map_keys(d.cells)))
            IF p.cells[c].Value IS DISTINCT FROM d.cells[c].Value
        ] END AS changed_columns
    FROM (SELECT * FROM replicas WHERE deployment = 'production') p
    FULL JOIN (SELECT * FROM replicas WHERE deployment = 'develop') d
        USING (tenant, name, record_key)
)
SELECT * FROM compared WHERE changed_columns IS DISTINCT FROM []
