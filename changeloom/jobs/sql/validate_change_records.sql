SELECT *
FROM (
    SELECT topic, log_partition, log_offset, record_key,
        CASE
            WHEN corrupt THEN 'corrupt'
            WHEN record_key IS NULL THEN 'null_key'
            WHEN NOT is_event THEN NULL
            WHEN coalesce(len(primary_keys), 0) = 0 THEN 'no_primary_key'
            WHEN list_bool_or([cells[c].Value IS NULL FOR c IN primary_keys])
                THEN 'null_primary_key'
            WHEN len(primary_keys) = 1 AND cells[primary_keys[1]].Value <> record_key
                THEN 'key_mismatch'
        END AS reason,
        record_value
    FROM decoded
)
WHERE reason IS NOT NULL
