SELECT city, source_file, count(*) AS num_rows FROM raw_trips GROUP BY ALL
