SELECT topic, record_key, log_partition, log_offset, logged_at, record_value,
    count(*) OVER (PARTITION BY topic, record_key) - 1 AS superseded
FROM (SELECT DISTINCT * FROM topic_records WHERE record_key IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY topic, record_key ORDER BY log_partition DESC, log_offset DESC
) = 1
