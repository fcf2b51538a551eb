SELECT source, hot_value, count(*) AS true_rows,
    (sum(count(*)) OVER (PARTITION BY source))::BIGINT AS total_rows
FROM (
    SELECT 'person_log.record_key' AS source, record_key AS hot_value FROM person_log
    UNION ALL SELECT 'person_address_log.personid', personid FROM person_address_log
    UNION ALL SELECT 'address_log.zipcode', zipcode FROM address_log
)
WHERE hot_value IS NOT NULL
GROUP BY source, hot_value
