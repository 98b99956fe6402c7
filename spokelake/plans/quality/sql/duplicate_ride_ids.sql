SELECT ride_id, count(*) AS copies,
    count(DISTINCT [rideable_type, started_at, ended_at, start_station_name, start_station_id, end_station_name,
        end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual]) AS versions,
    count(DISTINCT (city, source_file, load_ts)) AS loads,
    count(DISTINCT city)::INTEGER AS cities,
    min(load_ts) AS first_load,
    max(load_ts) AS last_load
FROM raw_trips
WHERE ride_id IS NOT NULL
GROUP BY ride_id
HAVING copies > 1
