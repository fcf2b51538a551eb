WITH lists AS (
    SELECT personid, list(struct_pack(record_key, address_type) ORDER BY record_key) AS members
    FROM live_links
    GROUP BY personid
)
SELECT personid, coalesce(len(members), 0) AS link_count, coalesce(members, []) AS links
FROM (SELECT DISTINCT personid FROM all_links WHERE is_write AND personid IS NOT NULL)
LEFT JOIN lists USING (personid)
