SELECT DISTINCT log_partition, log_offset, record_key,
    CASE WHEN NOT tombstone THEN list_filter([
        CASE WHEN active IS NOT NULL THEN 'active:boolean' END,
        CASE WHEN balance_cents IS NOT NULL THEN 'balance_cents:long' END,
        CASE WHEN birth_date IS NOT NULL THEN 'birth_date:date' END,
        CASE WHEN email IS NOT NULL THEN 'email:string' END,
        CASE WHEN gender IS NOT NULL THEN 'gender:string' END,
        CASE WHEN height_m IS NOT NULL THEN 'height_m:double' END,
        CASE WHEN login_count IS NOT NULL THEN 'login_count:integer' END,
        CASE WHEN name IS NOT NULL THEN 'name:string' END,
        CASE WHEN personid IS NOT NULL THEN 'personid:string' END,
        CASE WHEN remarks IS NOT NULL THEN 'remarks:string' END
    ], lambda entry: entry IS NOT NULL) END AS column_types,
    op,
    date_trunc('millisecond', changed_at) AS changed_at,
    primary_keys, name,
    date_trunc('millisecond', birth_date) AS birth_date,
    balance_cents, height_m, remarks
FROM person_log
