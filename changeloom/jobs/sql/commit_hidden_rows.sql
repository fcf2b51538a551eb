WITH counted AS (
    SELECT *,
        row_number() OVER (PARTITION BY log_name, record_key ORDER BY place DESC) - 1
            AS marker_count
    FROM (
        SELECT 'person_log' AS log_name, * FROM all_persons
        UNION ALL BY NAME SELECT 'person_address_log' AS log_name, * FROM all_links
        UNION ALL BY NAME SELECT 'address_log' AS log_name, * FROM all_addresses
    )
)
SELECT log_name, record_key, log_partition, log_offset, changed_at, marker_count
FROM counted
WHERE tombstone OR is_event
QUALIFY marker_count = min(marker_count) OVER (PARTITION BY log_name, record_key)
    AND is_write AND marker_count > 0
