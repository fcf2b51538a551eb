SELECT kind, tenant, deployment, name, log_partition, log_offset, record_key, op, changed_at
FROM sound_records
WHERE name IS NOT NULL AND is_event
