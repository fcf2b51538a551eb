SELECT log_partition, log_offset, record_key, op, changed_at, personid, name, gender, birth_date,
    email, login_count, balance_cents, height_m, active, remarks
FROM person_log
WHERE record_key IS NOT NULL AND NOT tombstone AND op IS DISTINCT FROM 'COMMIT'
