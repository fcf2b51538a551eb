SELECT personid, page, ((address_count + 9) // 10)::INT AS page_count, address_count,
    list(struct_pack(record_key, address_type, street, city) ORDER BY record_key) AS addresses
FROM (
    SELECT *,
        ((row_number() OVER (PARTITION BY personid ORDER BY record_key) + 9) // 10)::INT AS page,
        count(*) OVER (PARTITION BY personid) AS address_count
    FROM live_pairs
    WHERE personid IS NOT NULL
)
GROUP BY ALL
