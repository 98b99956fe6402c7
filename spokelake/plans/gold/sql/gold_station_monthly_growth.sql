WITH monthly AS (
    SELECT start_station_id AS station_id, date_trunc('month', start_time)::DATE AS month,
        count(DISTINCT ride_id) AS rides
    FROM trips
    WHERE ride_id IS NOT NULL AND start_station_id IS NOT NULL AND start_time IS NOT NULL
    GROUP BY ALL
)
SELECT m.station_id, m.month, m.rides,
    coalesce(max(earlier.rides) FILTER (earlier.month = m.month - INTERVAL 1 MONTH), 0) AS prev_month_rides,
    coalesce(max(earlier.rides) FILTER (earlier.month = m.month - INTERVAL 12 MONTH), 0) AS prev_year_rides,
    (m.rides - prev_year_rides) / nullif(prev_year_rides, 0) AS yoy_growth,
    (sum(earlier.rides) FILTER (earlier.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month))::BIGINT AS rides_12m,
    (rank() OVER (PARTITION BY m.month ORDER BY m.rides DESC))::INTEGER AS month_rank
FROM monthly m JOIN monthly earlier USING (station_id)
GROUP BY m.station_id, m.month, m.rides
