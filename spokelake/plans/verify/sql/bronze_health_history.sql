WITH checks AS (
    SELECT as_of, table_name
    FROM generate_series(TIMESTAMP '2024-01-08', TIMESTAMP '2026-04-13', INTERVAL 7 DAY) AS mondays(as_of),
        (VALUES ('trips_ny'), ('trips_jc'), ('weather_year')) AS names(table_name)
),
loaded AS (
    SELECT 'trips_' || lower(city) AS name, load_ts, file_month, count(*) AS n FROM raw_trips GROUP BY ALL
    UNION ALL
    SELECT 'weather_year', load_ts, NULL, count(*) FROM weather_year GROUP BY load_ts
),
last_week AS (
    SELECT as_of, checks.table_name, count(target_table) AS loads, coalesce(sum(error_count), 0)::BIGINT AS errors,
        count(*) FILTER (status = 'LOAD_FAILED') AS failed_loads
    FROM checks
    LEFT JOIN bronze_history
        ON target_table = checks.table_name AND last_load_time BETWEEN as_of - INTERVAL 7 DAY AND as_of
    GROUP BY ALL
),
gaps AS (
    SELECT as_of, table_name, (count(*) FILTER (is_missing))::INTEGER AS months_missing,
        min(label) FILTER (is_missing) AS first_missing
    FROM (
        SELECT as_of, table_name, strftime(first_day, '%Y%m') AS label, NOT EXISTS (
            FROM loaded WHERE name = table_name AND load_ts <= as_of AND file_month = strftime(first_day, '%Y%m')
        ) AS is_missing
        FROM checks, generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2026-04-01', INTERVAL 1 MONTH) AS months(first_day)
        WHERE table_name <> 'weather_year' AND first_day <= as_of
    )
    GROUP BY ALL
)
SELECT as_of, table_name,
    (SELECT coalesce(sum(n), 0)::BIGINT FROM loaded WHERE name = table_name AND load_ts <= as_of) AS table_rows,
    loads, errors, failed_loads, months_missing, first_missing
FROM last_week LEFT JOIN gaps USING (as_of, table_name)
