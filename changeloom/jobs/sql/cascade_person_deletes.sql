SELECT *
FROM (
    SELECT 'person_address_log' AS log_name, record_key, personid AS person_key FROM live_links
    UNION ALL SELECT 'attribute_log', record_key, personid FROM live_attributes
    UNION ALL SELECT 'preference_log', record_key, record_key FROM live_preferences
    UNION ALL
    SELECT 'document_log', record_key, objectid FROM live_attachments WHERE objecttype = 'PERSON'
)
WHERE person_key IN (SELECT record_key FROM latest_persons WHERE tombstone OR op = 'DELETE')
