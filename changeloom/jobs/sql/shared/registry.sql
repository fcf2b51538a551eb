-- Joins and lists that several statements need. A pair outlasts a DELETE, but is then not live.
pairs AS (
    SELECT record_key, l.addressid, personid, address_type, l.modified_by,
        street, house_number, zipcode, city, latitude,
        greatest(l.changed_at, a.changed_at) AS changed_at,
        NOT l.is_write AS link_deleted,
        NOT a.is_write AS address_deleted,
        struct_pack(record_key, address_type, street, house_number, zipcode, city, l.modified_by)
            AS member
    FROM latest_links l JOIN latest_addresses a USING (record_key)
    WHERE l.is_event AND a.is_event
),
live_pairs AS (
    SELECT * FROM pairs WHERE NOT link_deleted AND NOT address_deleted
),
winning_attributes AS (
    SELECT personid, lower(attr_name) AS name, attr_type AS type, attr_value AS value
    FROM live_attributes
    WHERE attr_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY personid, lower(attr_name) ORDER BY logged_at DESC, record_key DESC
    ) = 1
),
person_fields AS (
    SELECT record_key,
        unnest(['personid', 'name', 'gender', 'email']) AS name,
        'string' AS type,
        unnest([p.personid, p.name, p.gender, p.email]) AS value
    FROM live_persons p
),
attachment_lists AS (
    SELECT objecttype, objectid,
        list(struct_pack(record_key, title) ORDER BY record_key) AS documents
    FROM live_attachments
    WHERE data IS NOT NULL
    GROUP BY ALL
)
