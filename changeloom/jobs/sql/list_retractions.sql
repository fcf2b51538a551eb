WITH states AS (
    SELECT *,
        CASE WHEN is_write AND personid IS NOT NULL THEN struct_pack(personid, address_type) END
            AS state
    FROM all_links
),
signed AS (
    SELECT *, 1 AS sign, state AS member FROM states
    UNION ALL
    SELECT *, -1, lag(state) OVER (PARTITION BY record_key ORDER BY place) FROM states
)
SELECT log_partition, log_offset, sign, record_key, unnest(member)
FROM signed
WHERE member IS NOT NULL
