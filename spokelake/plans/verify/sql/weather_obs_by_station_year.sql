WITH layouts AS (
    SELECT 'by_station' AS layout, station_id, observation_date[1:4] AS yyyy FROM weather_station
    UNION ALL
    SELECT 'by_year', station_id, observation_date[1:4] FROM weather_year
)
SELECT station_id, yyyy, count(*) AS num_obs
FROM layouts
WHERE layout = 'by_station' AND yyyy IN ('2024', '2025', '2026')
    OR layout = 'by_year' AND yyyy BETWEEN '2024' AND '2026'
        AND station_id IN ('USW00094728', 'USW00094789', 'USW00014734')
GROUP BY layout, station_id, yyyy
