SELECT grouping(city, yyyymm, bike, rider)::INTEGER AS level, city, yyyymm,
    bike AS rideable_type, rider AS member_casual,
    count(*) AS rides, avg(duration_s) AS avg_seconds, count(DISTINCT start_station_id) AS stations
FROM (SELECT *, strftime(start_time, '%Y%m') AS yyyymm FROM rides)
GROUP BY CUBE (city, yyyymm, bike, rider)
HAVING count(*) > 0
