SELECT objectid, count(*) AS document_count,
    list(struct_pack(record_key, title, data) ORDER BY record_key) AS documents
FROM live_attachments
WHERE objecttype = 'PERSON' AND data IS NOT NULL AND objectid IS NOT NULL
GROUP BY objectid
