WITH batches AS (
    SELECT city, ride_id, year(load_ts) || '-Q' || quarter(load_ts) AS batch,
        arg_min([rideable_type, started_at, ended_at, start_station_name, start_station_id, end_station_name,
            end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual], precedence) AS fields
    FROM ranked_trips
    WHERE ride_id IS NOT NULL
    GROUP BY ALL
),
merges AS (
    SELECT city, batch,
        count(*) FILTER (stored IS NULL) AS inserted,
        count(stored) FILTER (stored IS DISTINCT FROM fields) AS updated,
        count(stored) FILTER (stored IS NOT DISTINCT FROM fields) AS unchanged
    FROM (SELECT *, lag(fields) OVER (PARTITION BY city, ride_id ORDER BY batch) AS stored FROM batches)
    GROUP BY ALL
)
SELECT *, (sum(inserted) OVER (PARTITION BY city ORDER BY batch))::BIGINT AS table_rows FROM merges
