SELECT 'rows' AS check_name, 'trips_ny' AS table_name, NULL::VARCHAR AS item, count(*) AS n FROM trips_ny
UNION ALL
SELECT 'rows', 'trips_jc', NULL, count(*) FROM trips_jc
UNION ALL
SELECT 'rows', 'weather_year', NULL, count(*) FROM weather_year
UNION ALL
SELECT 'rows_per_file', 'trips_' || lower(city), source_file, count(*) FROM raw_trips GROUP BY city, source_file
UNION ALL
SELECT 'bike_type', 'trips_' || lower(city), rideable_type, count(*) FROM raw_trips GROUP BY city, rideable_type
UNION ALL
SELECT 'element', 'weather_year', element, count(*)
FROM weather_year WHERE station_id IN ('USW00094728', 'USW00094789', 'USW00014734') GROUP BY element
UNION ALL
SELECT 'load_errors', target_table, status, sum(coalesce(error_count, 0))::BIGINT
FROM bronze_history WHERE last_load_time >= TIMESTAMP '2026-04-06' GROUP BY target_table, status
