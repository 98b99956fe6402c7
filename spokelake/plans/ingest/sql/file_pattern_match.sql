SELECT stage, path, name, ny, jc, weather, target_table FROM current_files
