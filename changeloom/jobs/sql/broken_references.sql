SELECT 'link_without_address' AS problem, record_key, personid
FROM live_links ANTI JOIN live_addresses USING (record_key)
UNION ALL
SELECT 'address_without_link', record_key, NULL
FROM live_addresses ANTI JOIN live_links USING (record_key)
UNION ALL
SELECT 'null_personid', record_key, NULL FROM live_links WHERE personid IS NULL
UNION ALL
SELECT 'link_without_person', record_key, personid
FROM live_links
WHERE personid IS NOT NULL AND personid NOT IN (SELECT record_key FROM live_persons)
