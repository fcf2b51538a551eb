WITH RECURSIVE ended AS (
    SELECT record_key,
        CASE WHEN objecttype = 'DOCUMENT' THEN 'broken' ELSE 'resolved' END AS status,
        CASE WHEN status = 'resolved' THEN record_key END AS root_key,
        CASE WHEN status = 'resolved' THEN 0 END AS depth
    FROM live_attachments
    WHERE objecttype IS DISTINCT FROM 'DOCUMENT'
        OR objectid IS NULL
        OR objectid NOT IN (SELECT record_key FROM live_attachments)
    UNION ALL
    SELECT child.record_key, status, root_key, depth + 1
    FROM ended JOIN live_attachments child ON child.objectid = ended.record_key
    WHERE child.objecttype = 'DOCUMENT'
)
SELECT d.record_key, coalesce(status, 'cycle') AS status, root_key,
    root.objecttype AS owner_type, root.objectid AS owner_id, depth
FROM live_attachments d
LEFT JOIN ended USING (record_key)
LEFT JOIN live_attachments root ON root.record_key = root_key
