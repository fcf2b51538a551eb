SELECT record_key,
    sum(len(members))::INT AS member_count,
    flatten(list(members ORDER BY topic = 'team_staff')) AS members
FROM current_lists
WHERE topic IN ('team_players', 'team_staff')
GROUP BY record_key
