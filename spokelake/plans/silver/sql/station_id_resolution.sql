WITH RECURSIVE links AS (
    SELECT a.station_id AS a, b.station_id AS b
    FROM stations a JOIN stations b USING (station_name)
    WHERE sin(radians(a.lat - b.lat) / 2) ** 2 + cos(radians(a.lat)) * cos(radians(b.lat))
        * sin(radians(a.lng - b.lng) / 2) ** 2 <= sin(50 / 6371000 / 2) ** 2
),
reach(station_id, other) AS (
    SELECT station_id, station_id FROM stations
    UNION
    SELECT station_id, b FROM reach JOIN links ON a = other
)
SELECT reach.station_id, first(other ORDER BY departures + arrivals DESC, other) AS conformed_id, count(*) AS group_size
FROM reach JOIN stations ON stations.station_id = other
GROUP BY reach.station_id
