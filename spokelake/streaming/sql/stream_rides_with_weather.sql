SELECT trips.city, ride_id, started_at, tmax / 10 AS tmax_c, prcp / 10 AS prcp_mm
FROM trips LEFT JOIN city_weather w ON w.city = trips.city AND w.day = start_time::DATE
