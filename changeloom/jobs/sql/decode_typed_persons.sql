WITH typed AS (
    SELECT * EXCLUDE (name),
        try_cast(regexp_extract(cells['birth_date'].Value, '^-?[0-9]+$') AS BIGINT) AS millis,
        CASE WHEN millis BETWEEN -2208988800000 AND 253402300799999
            THEN make_timestamptz(millis * 1000)
        END AS birth_date,
        try_cast(regexp_extract(cells['login_count'].Value, '^-?[0-9]+$') AS INT) AS login_count,
        try_cast(regexp_extract(cells['balance_cents'].Value, '^-?[0-9]+$') AS BIGINT)
            AS balance_cents,
        try_cast(regexp_extract(
            cells['height_m'].Value, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$'
        ) AS DOUBLE) AS height_m,
        CASE cells['active'].Value WHEN 'true' THEN true WHEN 'false' THEN false END AS active
    FROM decoded
    WHERE replica_of = 'PERSON' AND NOT corrupt
)
SELECT topic, log_partition, log_offset, record_key, tombstone, op,
    cells['personid'].Value AS personid,
    cells['name'].Value AS name,
    cells['gender'].Value AS gender,
    birth_date,
    cells['email'].Value AS email,
    login_count, balance_cents, height_m, active,
    cells['remarks'].Value AS remarks,
    [
        c FOR c IN list_sort(map_keys(cells))
        IF cells[c].Value IS NOT NULL AND CASE c
            WHEN 'birth_date' THEN birth_date IS NULL
            WHEN 'login_count' THEN login_count IS NULL
            WHEN 'balance_cents' THEN balance_cents IS NULL
            WHEN 'height_m' THEN height_m IS NULL
            WHEN 'active' THEN active IS NULL
        END
    ] AS bad_columns,
    [
        c FOR c IN list_sort(map_keys(cells))
        IF c NOT IN (
            'personid', 'name', 'gender', 'birth_date', 'email',
            'login_count', 'balance_cents', 'height_m', 'active', 'remarks'
        )
    ] AS extra_columns
FROM typed
