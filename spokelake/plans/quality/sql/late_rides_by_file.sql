SELECT city, source_file,
    CASE WHEN regexp_full_match(file_month, '\d{4}(0[1-9]|1[0-2])')
        THEN (file_month[1:4]::INTEGER - year(start_time)) * 12 + file_month[5:6]::INTEGER - month(start_time)
    END::INTEGER AS months_late,
    count(*) AS num_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY city, source_file) AS share
FROM trips
GROUP BY city, source_file, months_late
