SELECT kind, tenant, deployment, name, record_key, log_partition, log_offset, op,
    len([c FOR c IN map_values(cells) IF c.Value IS NOT NULL])::INT AS column_count
FROM live_records
WHERE name IS NOT NULL
