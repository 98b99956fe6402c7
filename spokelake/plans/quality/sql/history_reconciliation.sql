WITH reported AS (
    SELECT target_table AS table_name, string_split(file_name, '/')[-1] AS source_file,
        sum(coalesce(row_count, 0))::BIGINT AS history_rows
    FROM (SELECT DISTINCT * FROM bronze_history)
    GROUP BY 1, 2
),
held AS (
    SELECT 'trips_' || lower(city) AS table_name, source_file, count(*) AS held_rows FROM raw_trips GROUP BY ALL
    UNION ALL
    SELECT 'weather_year', source_file, count(*) FROM weather_year GROUP BY source_file
)
SELECT table_name, source_file, history_rows, coalesce(held_rows, 0) AS table_rows,
    CASE WHEN history_rows IS NULL THEN 'no_history' WHEN table_rows = history_rows THEN 'match'
        WHEN table_rows < history_rows THEN 'rows_missing' ELSE 'rows_extra' END AS verdict
FROM reported FULL JOIN held USING (table_name, source_file)
