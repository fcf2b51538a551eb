WITH RECURSIVE nodes AS (
    SELECT topic, record_key, []::VARCHAR[] AS steps, envelope FROM live_records
    UNION ALL
    SELECT topic, record_key, list_append(steps, child.key), child.value
    FROM (
        SELECT *, unnest(list_concat(
            map_entries((envelope -> 'SubMessage')::MAP(VARCHAR, JSON)),
            flatten([
                [
                    struct_pack(key := format('{}[{}]', entry.key, i - 1), value := element)
                    FOR element, i IN entry.value
                ]
                FOR entry IN map_entries((envelope -> 'SubMessages')::MAP(VARCHAR, JSON[]))
            ])
        )) AS child
        FROM nodes
    )
),
families AS (
    SELECT topic, record_key, steps[:-2] AS steps, count(*) AS children
    FROM nodes
    WHERE len(steps) > 0
    GROUP BY ALL
)
SELECT topic, record_key, array_to_string(steps, '/') AS path, len(steps)::INT AS depth,
    list_sort([
        struct_pack(name := c.key, type := c.value ->> 'Type', value := c.value ->> 'Value')
        FOR c IN map_entries((envelope -> 'Columns')::MAP(VARCHAR, JSON))
    ]) AS cells,
    coalesce(children, 0)::INT AS child_count
FROM nodes LEFT JOIN families USING (topic, record_key, steps)
WHERE len(steps) > 0
