SELECT topic, cells['personid'].Value AS personid, count(*)::INT AS member_count, list(
    struct_pack(op, cells := list_sort([
        struct_pack(name := c.key, type := c.value.Type, value := c.value.Value)
        FOR c IN map_entries(cells)
    ])) ORDER BY record_key
) AS members
FROM live_records
WHERE replica_of = 'PERSONADDRESS' AND cells['address_type'].Value = 'HOME'
    AND cells['addressid'].Value IS NOT NULL AND personid IS NOT NULL
GROUP BY ALL
