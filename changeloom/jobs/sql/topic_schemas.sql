SELECT topic, column_name, column_type,
    count(*) AS records,
    count(*) FILTER (value_text IS NULL) AS null_values,
    count(*) FILTER (is_primary) AS primary_records,
    min(logged_at) AS first_seen,
    max(logged_at) AS last_seen,
    count(*) OVER (PARTITION BY topic, column_name) > 1 AS drifting
FROM record_columns
GROUP BY topic, column_name, column_type
