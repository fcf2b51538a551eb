WITH lists AS (
    SELECT m.tenant, m.deployment, m.cells['personid'].Value AS record_key, list(
        struct_pack(
            m.record_key,
            teamid := m.cells['teamid'].Value,
            role := m.cells['role'].Value,
            team_name := t.name,
            team_nested_count := t.nested_count
        ) ORDER BY m.record_key
    ) AS memberships
    FROM live_records m LEFT JOIN live_teams t
        ON t.tenant = m.tenant AND t.deployment = m.deployment
        AND t.record_key = m.cells['teamid'].Value
    WHERE m.replica_of = 'league-TEAMMEMBER'
    GROUP BY ALL
)
SELECT tenant, deployment, record_key, cells['name'].Value AS name, memberships
FROM live_records LEFT JOIN lists USING (tenant, deployment, record_key)
WHERE replica_of = 'PERSON'
