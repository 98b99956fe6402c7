SELECT DISTINCT * EXCLUDE (source_file, load_ts, file_month) FROM raw_trips WHERE ride_id IS NOT NULL
