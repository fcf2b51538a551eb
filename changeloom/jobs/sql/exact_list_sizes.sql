SELECT log_name, list(size ORDER BY size) AS sizes
FROM (
    SELECT log_name, count(*) AS size
    FROM (
        SELECT 'person_address_log' AS log_name, personid AS owner FROM live_links
        UNION ALL SELECT 'attribute_log', personid FROM live_attributes
        UNION ALL SELECT 'document_log', objectid FROM live_attachments
    )
    WHERE owner IS NOT NULL
    GROUP BY log_name, owner
)
GROUP BY log_name
