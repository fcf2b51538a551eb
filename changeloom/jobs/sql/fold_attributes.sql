SELECT record_key, list(struct_pack(name, type, value) ORDER BY name) AS fields
FROM (
    SELECT f.* FROM person_fields f
    ANTI JOIN winning_attributes a ON a.personid = f.record_key AND a.name = f.name
    UNION ALL
    SELECT * FROM winning_attributes WHERE personid IN (SELECT record_key FROM live_persons)
)
GROUP BY record_key
