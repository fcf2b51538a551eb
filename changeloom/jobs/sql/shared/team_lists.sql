-- Every sound version of the team lists, and the current one of each topic and team.
list_versions AS (
    SELECT topic, log_partition, log_offset, record_key,
        [log_partition, log_offset] AS place,
        [
            struct_pack(
                changed_at := make_timestamptz((element ->> 'Timestamp')::BIGINT * 1000),
                personid := element ->> '$.Columns.personid.Value',
                role := element ->> '$.Columns.role.Value',
                shirt_number := try_cast(
                    regexp_extract(element ->> '$.Columns.shirt_number.Value', '^-?[0-9]+$') AS INT
                )
            )
            FOR element IN coalesce(elements, [])
        ] AS members
    FROM (
        SELECT DISTINCT *,
            try(decode(record_value)::JSON) AS content,
            content -> '$[*]' AS elements
        FROM list_records
    )
    WHERE record_value IS NULL
        OR json_type(content) = 'ARRAY' AND len(content -> '$[*].Columns') = len(elements)
),
current_lists AS (
    SELECT topic, record_key,
        [struct_pack(personid := m.personid, role := m.role) FOR m IN members] AS members
    FROM list_versions
    WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY topic, record_key ORDER BY place DESC) = 1
)
