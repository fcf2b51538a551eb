SELECT record_key, NOT is_write AS deleted,
    CASE WHEN is_write THEN name END AS name,
    CASE WHEN is_write THEN members END AS addresses
FROM latest_persons
LEFT JOIN (
    SELECT personid AS owner, list(member ORDER BY record_key) AS members FROM pairs GROUP BY ALL
) ON owner = record_key
WHERE record_key IN (SELECT record_key FROM all_persons WHERE is_write)
