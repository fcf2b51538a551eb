SELECT record_key, (row_number() OVER (PARTITION BY record_key ORDER BY place))::INT AS move,
    from_personid, personid AS to_personid, logged_at
FROM (
    SELECT *, lag(personid) OVER (PARTITION BY record_key ORDER BY place) AS from_personid
    FROM all_links
    WHERE is_write AND personid IS NOT NULL
)
WHERE personid <> from_personid
