SELECT record_key, tombstone, CASE WHEN NOT tombstone THEN 'UPDATE' END AS op, primary_key,
    masked[1] AS addressid, masked[2] AS street, masked[3] AS zipcode, masked[4] AS city,
    NULL::DOUBLE AS latitude, masked[5] AS modified_by
FROM (
    SELECT *, list_transform(
        [addressid, street, zipcode, city, modified_by],
        lambda text, i: CASE
            WHEN primary_key = ['addressid', 'street', 'zipcode', 'city', 'modified_by'][i]
                THEN text
            ELSE repeat('x', length(regexp_replace(text, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')))
        END
    ) AS masked
    FROM maskable_addresses
)
