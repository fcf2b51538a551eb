SELECT record_key, count(*) AS records, count(*) FILTER (behind > 0) AS late_records,
    max(behind) // 1000 AS max_lag_ms, arg_max(behind > 0, place) AS last_is_late
FROM (
    SELECT *,
        max(epoch_us(changed_at)) OVER (PARTITION BY record_key ORDER BY place)
            - epoch_us(changed_at) AS behind
    FROM all_persons
    WHERE changed_at IS NOT NULL
)
GROUP BY record_key
HAVING late_records > 0
