-- A typed log's distinct keyed records, the latest of each key, and the live rows.
all_{rows} AS (
    SELECT DISTINCT *,
        [log_partition, log_offset] AS place,
        NOT tombstone AND op IS DISTINCT FROM 'COMMIT' AS is_event,
        is_event AND op IS DISTINCT FROM 'DELETE' AS is_write
    FROM {log}
    WHERE record_key IS NOT NULL
),
latest_{rows} AS (
    SELECT * FROM all_{rows}
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY place DESC) = 1
),
live_{rows} AS (
    SELECT * FROM latest_{rows} WHERE is_write
),
maskable_{rows} AS (
    SELECT *, CASE WHEN NOT tombstone THEN primary_keys[1] END AS primary_key
    FROM all_{rows}
    WHERE tombstone OR primary_keys[1] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY place DESC) = 1
)
