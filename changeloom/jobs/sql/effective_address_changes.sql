WITH states AS (
    SELECT *, CASE WHEN is_write THEN
        struct_pack(addressid, street, house_number, zipcode, city, latitude, modified_by)
    END AS state
    FROM all_addresses
)
SELECT log_partition, log_offset, record_key,
    CASE WHEN earlier IS NULL THEN 'insert' WHEN state IS NULL THEN 'delete' ELSE 'update' END
        AS action,
    unnest(state)
FROM (SELECT *, lag(state) OVER (PARTITION BY record_key ORDER BY place) AS earlier FROM states)
WHERE state IS DISTINCT FROM earlier
