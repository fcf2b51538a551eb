SELECT record_key, tombstone, CASE WHEN NOT tombstone THEN 'UPDATE' END AS op, primary_key,
    masked[1] AS personid, masked[2] AS name, masked[3] AS gender, masked[4] AS email,
    NULL::DOUBLE AS height_m, NULL::BOOLEAN AS active, masked[5] AS remarks
FROM (
    SELECT *, list_transform(
        [personid, name, gender, email, remarks],
        lambda text, i: CASE
            WHEN primary_key = ['personid', 'name', 'gender', 'email', 'remarks'][i] THEN text
            ELSE repeat('x', length(regexp_replace(text, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')))
        END
    ) AS masked
    FROM maskable_persons
)
