WITH teams AS (
    SELECT record_key,
        coalesce(first(members) FILTER (topic = 'team_players'), []) AS players,
        [m.personid FOR m IN first(members) FILTER (topic = 'team_suspended')] AS suspended
    FROM current_lists
    WHERE topic IN ('team_players', 'team_suspended')
    GROUP BY record_key
)
SELECT record_key, (len(players) - len(members))::INT AS removed_count, members
FROM (
    SELECT *, [m FOR m IN players IF list_position(suspended, m.personid) IS NULL] AS members
    FROM teams
)
