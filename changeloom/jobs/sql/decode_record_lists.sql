SELECT topic, log_partition, log_offset, record_key, len(members)::INT AS member_count, members
FROM list_versions
