SELECT personid, count(*)::INT AS member_count,
    list(struct_pack(attr_name, attr_type, attr_value) ORDER BY record_key) AS members
FROM live_attributes
WHERE personid IS NOT NULL
GROUP BY personid
