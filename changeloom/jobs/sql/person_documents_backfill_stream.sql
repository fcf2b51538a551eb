SELECT record_key, name, addresses
FROM live_persons
LEFT JOIN (
    SELECT personid AS owner, list(member ORDER BY record_key) AS addresses
    FROM live_pairs
    GROUP BY ALL
) ON owner = record_key
