SELECT start_station_id AS station_id, date_trunc('hour', start_time) AS hour_start, count(*) AS departures,
    count(*) FILTER (rideable_type = 'electric_bike') AS electric
FROM trips
WHERE start_station_id IS NOT NULL AND start_time IS NOT NULL
GROUP BY ALL
