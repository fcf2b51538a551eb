WITH texts AS (
    SELECT personid AS record_key, map(list(name), list(value)) AS texts,
        try_cast(regexp_extract(texts['joinedon'], '^-?[0-9]+$') AS BIGINT) AS millis
    FROM winning_attributes
    GROUP BY personid
)
SELECT record_key, name,
    t.texts['shirtsize'] AS shirtsize,
    try_cast(regexp_extract(t.texts['shirtnumber'], '^-?[0-9]+$') AS INT) AS shirtnumber,
    try_cast(regexp_extract(t.texts['licence'], '^-?[0-9]+$') AS BIGINT) AS licence,
    CASE WHEN millis BETWEEN -2208988800000 AND 253402300799999
        THEN make_timestamptz(millis * 1000)
    END AS joinedon,
    try_cast(regexp_extract(t.texts['rating'], '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS rating,
    CASE t.texts['volunteer'] WHEN 'true' THEN true WHEN 'false' THEN false END AS volunteer
FROM live_persons LEFT JOIN texts t USING (record_key)
