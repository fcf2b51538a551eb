WITH positions AS (
    SELECT topic, log_partition, log_offset, record_key, record_value, count(*) AS deliveries
    FROM topic_records
    GROUP BY ALL
)
SELECT topic, log_partition,
    count(*) AS records,
    sum(deliveries - 1)::BIGINT AS redelivered,
    min(log_offset) AS first_offset,
    max(log_offset) + 1 AS next_offset,
    count(*) FILTER (record_key IS NULL) AS null_keys,
    count(*) FILTER (record_value IS NULL) AS tombstones,
    coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes,
    count(DISTINCT record_key) FILTER (homes > 1) AS split_keys
FROM (
    SELECT *, count(DISTINCT log_partition) OVER (PARTITION BY topic, record_key) AS homes
    FROM positions
)
GROUP BY topic, log_partition
