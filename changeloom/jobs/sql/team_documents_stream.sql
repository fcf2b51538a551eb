WITH lists AS (
    SELECT record_key, map(list(topic), list([m.personid FOR m IN members])) AS by_topic
    FROM current_lists GROUP BY record_key
)
SELECT topic, record_key, name, by_topic['team_players'] AS players, by_topic['team_staff'] AS staff,
    by_topic['team_suspended'] AS suspended, nested_count
FROM live_teams LEFT JOIN lists USING (record_key)
