WITH added AS (
    SELECT record_key, attr_name AS name, attr_type AS type, attr_value AS value
    FROM live_preferences SEMI JOIN live_persons USING (record_key)
    WHERE attr_name IS NOT NULL
)
SELECT record_key, max(added_name) AS added_name,
    list(struct_pack(name, type, value) ORDER BY name) AS fields
FROM (
    SELECT *, name AS added_name FROM added
    UNION ALL
    SELECT *, NULL FROM person_fields ANTI JOIN added USING (record_key, name)
)
GROUP BY record_key
