WITH RECURSIVE links AS (
    SELECT unnest([start_station_id, end_station_id]) AS a, unnest([end_station_id, start_station_id]) AS b, ride_id
    FROM raw_trips
),
strong_links AS (SELECT a, b FROM links WHERE a <> b GROUP BY ALL HAVING count(DISTINCT ride_id) >= 2),
reach(station_id, other) AS (
    SELECT DISTINCT station_id, station_id FROM mentions
    UNION
    SELECT station_id, b FROM reach JOIN strong_links ON a = other
)
SELECT station_id, min(other) AS component, count(*) AS component_size FROM reach GROUP BY station_id
