WITH kept AS (
    SELECT topic, record_key, primary_keys[1] AS column_name, cells[column_name].Value AS text
    FROM sound_records
    WHERE replica_of IN ('PERSON', 'ADDRESS') AND (tombstone OR primary_keys[1] IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY topic, record_key ORDER BY place DESC) = 1
)
SELECT topic, column_name,
    count(*) AS kept_values,
    count(*) FILTER (text <> record_key) AS beyond_key
FROM kept
WHERE text IS NOT NULL
GROUP BY topic, column_name
