-- The distinct raw records, decoded, and the tables and columns that they make.
envelopes AS (
    SELECT DISTINCT *,
        try(decode(record_value)::JSON) AS envelope,
        regexp_extract(
            regexp_replace(topic, '^REPLICATION-', ''),
            '^([^-]+)-([^-]+)-(.+)$',
            ['tenant', 'deployment', 'name']
        ) AS parts
    FROM topic_records
),
decoded AS (
    SELECT *,
        [log_partition, log_offset] AS place,
        CASE WHEN starts_with(topic, 'REPLICATION-') THEN 'replication' ELSE 'internal' END AS kind,
        parts.tenant AS tenant,
        parts.deployment AS deployment,
        nullif(parts.name, '') AS name,
        CASE WHEN kind = 'replication' THEN name END AS replica_of,
        record_value IS NULL AS tombstone,
        NOT tombstone AND json_type(envelope, '$.Columns') IS DISTINCT FROM 'OBJECT' AS corrupt,
        envelope ->> 'Operation' AS op,
        make_timestamptz((envelope ->> 'Timestamp')::BIGINT * 1000) AS changed_at,
        (envelope -> 'PrimaryKeys')::VARCHAR[] AS primary_keys,
        (envelope -> 'Columns')::MAP(VARCHAR, STRUCT("Type" VARCHAR, "Value" VARCHAR)) AS cells,
        NOT tombstone AND op IS DISTINCT FROM 'COMMIT' AS is_event,
        is_event AND op IS DISTINCT FROM 'DELETE' AS is_write
    FROM envelopes
),
sound_records AS (
    SELECT * FROM decoded WHERE record_key IS NOT NULL AND NOT corrupt
),
latest_records AS (
    SELECT * FROM sound_records
    QUALIFY row_number() OVER (PARTITION BY topic, record_key ORDER BY place DESC) = 1
),
live_records AS (
    SELECT * FROM latest_records WHERE is_write
),
live_teams AS (
    SELECT topic, tenant, deployment, record_key, cells['name'].Value AS name,
        (len(envelope -> '$..Columns') - 1)::INT AS nested_count
    FROM live_records t WHERE kind = 'internal' AND t.name = 'TEAMVIEW'
),
record_columns AS (
    SELECT *,
        cells[column_name].Type AS column_type,
        cells[column_name].Value AS value_text,
        coalesce(list_contains(primary_keys, column_name), false) AS is_primary
    FROM (SELECT *, unnest(map_keys(cells)) AS column_name FROM decoded WHERE NOT corrupt)
)
