SELECT zipcode, count(*) AS address_count,
    list(struct_pack(record_key, street, house_number, city) ORDER BY record_key) AS addresses
FROM live_addresses
WHERE zipcode IS NOT NULL
GROUP BY zipcode
