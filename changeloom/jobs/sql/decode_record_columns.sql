SELECT topic, log_partition, log_offset, column_name, record_key, op, changed_at,
    column_type, value_text, is_primary
FROM record_columns
