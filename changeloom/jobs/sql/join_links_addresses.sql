SELECT * EXCLUDE (link_deleted, address_deleted, member) FROM live_pairs
