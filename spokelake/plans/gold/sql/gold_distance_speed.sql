SELECT city, bike AS rideable_type, least(floor(km), 10)::INTEGER AS km_band, count(*) AS rides, sum(km) AS total_km,
    sum(km) / sum(duration_s / 3600) AS speed_kmh
FROM (
    SELECT *, 2 * 6371 * asin(least(1, sqrt(sin(radians(target.lat - origin.lat) / 2) ** 2
        + cos(radians(origin.lat)) * cos(radians(target.lat)) * sin(radians(target.lng - origin.lng) / 2) ** 2))) AS km
    FROM rides
    WHERE origin IS NOT NULL AND target IS NOT NULL
)
GROUP BY ALL
