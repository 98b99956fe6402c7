WITH routes AS (
    SELECT city, strftime(start_time, '%Y%m') AS yyyymm, start_station_id, end_station_id,
        count(DISTINCT ride_id) AS rides
    FROM trips
    WHERE ride_id IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND start_time IS NOT NULL
    GROUP BY ALL
)
SELECT city, yyyymm,
    (row_number() OVER (same_month ORDER BY rides DESC, start_station_id, end_station_id))::INTEGER AS rank,
    start_station_id, end_station_id, rides, rides / sum(rides) OVER same_month AS share
FROM routes
WINDOW same_month AS (PARTITION BY city, yyyymm)
QUALIFY rank <= 10
