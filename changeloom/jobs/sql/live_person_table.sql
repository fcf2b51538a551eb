SELECT record_key, log_partition, log_offset, op, changed_at, personid, name, gender, birth_date,
    email, login_count, balance_cents, height_m, active, remarks
FROM live_persons
