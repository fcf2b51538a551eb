SELECT topic, log_partition, log_offset, record_key, tombstone, op,
    [
        struct_pack(name := c, value := cells[c].Value)
        FOR c IN filled IF list_contains(kept_names, c)
    ] AS kept,
    [
        struct_pack(name := c, value := repeat(
            'x', length(regexp_replace(cells[c].Value, '[\x{10000}-\x{10FFFF}]', 'xx', 'g'))
        ))
        FOR c IN filled IF NOT list_contains(kept_names, c) AND cells[c].Type = 'string'
    ] AS masked_strings
FROM (
    SELECT *,
        list_append(primary_keys, 'personid') AS kept_names,
        list_sort([c FOR c IN map_keys(cells) IF cells[c].Value IS NOT NULL]) AS filled
    FROM sound_records
    WHERE kind = 'replication'
)
