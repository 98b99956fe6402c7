WITH names AS (
    SELECT start_station_id, start_station_name AS station_name
    FROM rides
    WHERE start_station_name IS NOT NULL
    GROUP BY start_station_id, start_station_name
    QUALIFY row_number() OVER (PARTITION BY start_station_id ORDER BY count(*) DESC, start_station_name) = 1
)
SELECT city, date_trunc('month', start_time)::DATE AS month, isodow(start_time) >= 6 AS is_weekend, start_station_id,
    rider AS member_casual, station_name, count(*) AS rides, sum(duration_s) AS total_seconds
FROM rides LEFT JOIN names USING (start_station_id)
GROUP BY ALL
