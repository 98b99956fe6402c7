-- A row of nulls that does not count keeps the columns of an empty table in the result.
WITH marked_trips AS (
    SELECT 'trips_' || lower(city) AS table_name, true AS counts, * EXCLUDE (city, source_file, load_ts, file_month)
    FROM raw_trips
    UNION ALL BY NAME
    SELECT unnest(['trips_ny', 'trips_jc']) AS table_name, false AS counts
),
marked_weather AS (
    SELECT 'weather_year' AS table_name, true AS counts, * EXCLUDE (source_file, load_ts) FROM weather_year
    UNION ALL BY NAME
    SELECT 'weather_year' AS table_name, false AS counts
),
cells AS (
    FROM marked_trips UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, counts))))
    UNION ALL
    FROM marked_weather UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, counts))))
)
SELECT table_name, column_name,
    count(*) FILTER (counts) AS num_rows,
    count(*) FILTER (counts AND value IS NULL) AS nulls,
    count(DISTINCT value) AS distinct_values,
    min(length(value))::INTEGER AS min_length,
    max(length(value))::INTEGER AS max_length,
    count(*) FILTER (contains(value, chr(65533))) AS bad_byte_rows
FROM cells
GROUP BY ALL
