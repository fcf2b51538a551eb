WITH versions AS (
    SELECT *,
        lag(ids, 1, []) OVER (PARTITION BY topic, record_key ORDER BY place) AS earlier_ids
    FROM (SELECT *, [m.personid FOR m IN members] AS ids FROM list_versions)
    WHERE record_key IS NOT NULL
),
compared AS (
    SELECT topic, log_partition, log_offset, record_key,
        [id FOR id IN ids IF list_position(earlier_ids, id) IS NULL] AS added,
        [id FOR id IN earlier_ids IF list_position(ids, id) IS NULL] AS removed
    FROM versions
)
SELECT * FROM compared WHERE len(added) + len(removed) > 0
