SELECT record_key, personid, link_deleted, address_deleted, street, city
FROM pairs
WHERE (link_deleted OR address_deleted) AND personid IN (SELECT record_key FROM live_persons)
