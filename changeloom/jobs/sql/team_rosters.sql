WITH lists AS (
    SELECT m.tenant, m.deployment, m.cells['teamid'].Value AS record_key, list(
        struct_pack(
            m.record_key,
            personid := p.record_key,
            role := m.cells['role'].Value,
            name := p.cells['name'].Value
        ) ORDER BY m.record_key
    ) AS members
    FROM live_records m JOIN live_records p USING (tenant, deployment)
    WHERE m.replica_of = 'league-TEAMMEMBER' AND p.replica_of = 'PERSON'
        AND p.record_key = m.cells['personid'].Value
    GROUP BY ALL
)
SELECT tenant, deployment, record_key, cells['name'].Value AS name, members
FROM live_records t LEFT JOIN lists USING (tenant, deployment, record_key)
WHERE kind = 'internal' AND t.name = 'TEAMVIEW'
