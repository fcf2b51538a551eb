SELECT * EXCLUDE (changed_at, link_deleted, address_deleted, member) FROM live_pairs
