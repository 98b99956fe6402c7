SELECT city, ride_id, nullif(bike, '') AS rideable_type, start_time AS started_at, end_time AS ended_at, duration_s,
    nullif(trim(start_station_name, ' '), '') AS start_station_name,
    nullif(trim(start_station_id, ' '), '') AS start_station_id,
    nullif(trim(end_station_name, ' '), '') AS end_station_name,
    nullif(trim(end_station_id, ' '), '') AS end_station_id,
    origin.lat AS start_lat, origin.lng AS start_lng, target.lat AS end_lat, target.lng AS end_lng,
    nullif(rider, '') AS member_casual, source_file
FROM rides
