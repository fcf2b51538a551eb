SELECT personid, count(*) AS address_count, list(member ORDER BY record_key) AS addresses
FROM live_pairs
WHERE personid IS NOT NULL
GROUP BY personid
