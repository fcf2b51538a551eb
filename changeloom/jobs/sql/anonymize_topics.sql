SELECT topic, record_key, tombstone, CASE WHEN NOT tombstone THEN 'UPDATE' END AS op, primary_key,
    cells[primary_key].Value AS kept_value,
    [
        struct_pack(name := c, value := repeat(
            'x', length(regexp_replace(cells[c].Value, '[\x{10000}-\x{10FFFF}]', 'xx', 'g'))
        ))
        FOR c IN list_sort(map_keys(cells))
        IF c <> primary_key AND cells[c].Type = 'string' AND cells[c].Value IS NOT NULL
    ] AS masked_strings,
    [
        c FOR c IN list_sort(map_keys(cells))
        IF cells[c].Value IS NULL
            OR c <> primary_key AND cells[c].Type NOT IN ('string', 'integer', 'long', 'date')
    ] AS null_columns
FROM (SELECT *, primary_keys[1] AS primary_key FROM sound_records)
WHERE replica_of IN ('PERSON', 'ADDRESS') AND (tombstone OR primary_key IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY topic, record_key ORDER BY place DESC) = 1
