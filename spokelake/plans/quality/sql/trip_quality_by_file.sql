SELECT city, source_file, count(*) AS num_rows,
    count(*) FILTER (ride_id = 'ride_id') AS header_rows,
    count(*) FILTER (ride_id IS NULL) AS no_ride_id,
    count(*) FILTER (duration_s IS NULL) AS bad_time,
    count(*) FILTER (end_time <= start_time) AS not_after_start,
    count(*) FILTER (end_time > start_time + INTERVAL 24 HOUR) AS over_a_day,
    count(*) FILTER (start_station_id IS NULL OR end_station_id IS NULL) AS no_station,
    count(*) FILTER (origin IS NULL OR target IS NULL) AS bad_position,
    count(*) FILTER (
        (rideable_type IN ('classic_bike', 'electric_bike', 'docked_bike') AND member_casual IN ('member', 'casual'))
        IS NOT TRUE
    ) AS odd_category
FROM trips
GROUP BY city, source_file
