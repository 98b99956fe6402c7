WITH docks AS (
    SELECT station_id, median(point.lat) AS lat, median(point.lng) AS lng
    FROM mentions WHERE is_start AND point IS NOT NULL GROUP BY station_id
),
ends AS (
    SELECT DISTINCT city, ride_id, end_lat, end_lng, target
    FROM trips WHERE ride_id IS NOT NULL AND end_station_id IS NULL AND target IS NOT NULL
),
nearest AS (
    SELECT city, ride_id, end_lat, end_lng, station_id,
        2 * 6371000 * asin(least(1, sqrt(sin(radians(lat - target.lat) / 2) ** 2
            + cos(radians(lat)) * cos(radians(target.lat)) * sin(radians(lng - target.lng) / 2) ** 2))) AS distance_m
    FROM ends JOIN docks ON lat BETWEEN target.lat - 0.003 AND target.lat + 0.003
    WHERE distance_m <= 250
    QUALIFY row_number() OVER (PARTITION BY city, ride_id, end_lat, end_lng ORDER BY distance_m, station_id) = 1
)
SELECT * EXCLUDE (target) FROM ends LEFT JOIN nearest USING (city, ride_id, end_lat, end_lng)
