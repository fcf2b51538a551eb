SELECT topic, month, count(*) AS row_count, count(DISTINCT record_key) AS active_keys,
    (sum(count(DISTINCT record_key) FILTER (is_new)) OVER so_far)::BIGINT AS total_keys
FROM (
    SELECT *, month = min(month) OVER (PARTITION BY topic, record_key) AS is_new
    FROM (SELECT *, strftime(logged_at AT TIME ZONE 'UTC', '%Y-%m') AS month FROM topic_records)
    WHERE record_key IS NOT NULL
)
GROUP BY topic, month
WINDOW so_far AS (PARTITION BY topic ORDER BY month)
