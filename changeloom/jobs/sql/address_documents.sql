SELECT a.record_key, street, city, address_type,
    CASE WHEN p.record_key IS NOT NULL THEN struct_pack(p.record_key, p.name, p.email) END AS owner,
    d.documents
FROM live_addresses a
LEFT JOIN live_links l USING (record_key)
LEFT JOIN live_persons p ON p.record_key = l.personid
LEFT JOIN attachment_lists d ON d.objectid = a.record_key AND d.objecttype = 'ADDRESS'
