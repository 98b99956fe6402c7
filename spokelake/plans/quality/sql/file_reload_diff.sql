WITH reloads AS (
    SELECT *, lag(load_ts) OVER (PARTITION BY city, source_file ORDER BY load_ts) AS previous_load_ts
    FROM (SELECT DISTINCT city, source_file, load_ts FROM raw_trips)
    QUALIFY previous_load_ts IS NOT NULL
),
contents AS (
    SELECT city, source_file, load_ts, ride_id,
        list_sort(list(DISTINCT [rideable_type, started_at, ended_at, start_station_name, start_station_id,
            end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual])) AS records
    FROM raw_trips
    WHERE ride_id IS NOT NULL
    GROUP BY ALL
),
later AS (SELECT * FROM reloads JOIN contents USING (city, source_file, load_ts)),
earlier AS (
    SELECT r.*, ride_id, records
    FROM reloads r JOIN contents c ON (c.city, c.source_file, c.load_ts) = (r.city, r.source_file, r.previous_load_ts)
)
SELECT city, source_file, load_ts, ride_id,
    CASE WHEN earlier.records IS NULL THEN 'added'
        WHEN later.records IS NULL THEN 'removed' ELSE 'changed' END AS change,
    previous_load_ts
FROM earlier FULL JOIN later USING (city, source_file, load_ts, previous_load_ts, ride_id)
WHERE earlier.records IS DISTINCT FROM later.records
