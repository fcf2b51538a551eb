WITH states AS (
    SELECT *, CASE WHEN is_write THEN struct_pack(
        personid, name, gender, birth_date, email, login_count, balance_cents, height_m, active,
        remarks
    ) END AS state
    FROM all_persons
),
changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY record_key ORDER BY place)
)
SELECT record_key, count(state) OVER by_key AS version,
    logged_at AS valid_from, lead(logged_at) OVER by_key AS valid_to, state.*
FROM changes
WINDOW by_key AS (PARTITION BY record_key ORDER BY place)
QUALIFY is_write
