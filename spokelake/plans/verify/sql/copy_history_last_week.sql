SELECT * EXCLUDE (target_table) FROM bronze_history WHERE last_load_time >= TIMESTAMP '2026-04-06'
