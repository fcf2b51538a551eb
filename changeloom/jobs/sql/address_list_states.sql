WITH listed AS (
    SELECT personid AS record_key, list(p.record_key ORDER BY p.record_key) AS keys
    FROM live_pairs p
    GROUP BY personid
),
named AS (
    SELECT DISTINCT personid AS record_key, true AS once_named
    FROM all_links
    WHERE is_write AND record_key IN (SELECT record_key FROM all_addresses WHERE is_write)
)
SELECT record_key,
    CASE WHEN keys IS NOT NULL THEN 'filled' WHEN once_named THEN 'emptied' ELSE 'absent' END
        AS state,
    coalesce(keys, CASE WHEN once_named THEN [] END) AS address_keys
FROM live_persons LEFT JOIN listed USING (record_key) LEFT JOIN named USING (record_key)
