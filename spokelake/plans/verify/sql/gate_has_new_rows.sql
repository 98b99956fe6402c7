SELECT check_at, count(*) FILTER (city = 'NY') AS ny_rows, count(*) FILTER (city = 'JC') AS jc_rows,
    count(city) > 0 AS run_weather
FROM (
    SELECT check_at, lag(check_at, 1, TIMESTAMP '-infinity') OVER (ORDER BY check_at) AS previous
    FROM generate_series(TIMESTAMP '2024-01-07 04:00:00', TIMESTAMP '2026-04-12 04:00:00', INTERVAL 7 DAY) t(check_at)
)
LEFT JOIN raw_trips ON load_ts > previous AND load_ts <= check_at
GROUP BY check_at
