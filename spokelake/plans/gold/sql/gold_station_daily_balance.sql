WITH events AS (
    SELECT start_station_id AS station_id, start_time AS moment, 1 AS taken FROM rides
    UNION ALL
    SELECT end_station_id, end_time, -1 FROM rides
)
SELECT station_id, moment::DATE AS day,
    count(*) FILTER (taken = 1) AS departures, count(*) FILTER (taken = -1) AS arrivals,
    arrivals - departures AS net_inflow, greatest(max(excess), 0)::BIGINT AS bikes_needed
FROM (SELECT *, sum(taken) OVER (PARTITION BY station_id, moment::DATE ORDER BY moment) AS excess FROM events)
WHERE station_id IS NOT NULL
GROUP BY station_id, day
