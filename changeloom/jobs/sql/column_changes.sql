WITH updates AS (
    SELECT *, lag(cells) OVER by_key AS old_cells
    FROM sound_records
    WINDOW by_key AS (PARTITION BY topic, record_key ORDER BY place)
    QUALIFY is_write AND lag(is_write) OVER by_key
)
SELECT topic, log_partition, log_offset, column_name, record_key,
    old_cells[column_name].Value AS old_value,
    cells[column_name].Value AS new_value
FROM (
    SELECT *, unnest(list_distinct(map_keys(cells) || map_keys(old_cells))) AS column_name
    FROM updates
)
WHERE old_value IS DISTINCT FROM new_value
