WITH departures AS (
    SELECT station_id, event_time,
        event_time - lag(event_time) OVER (PARTITION BY station_id ORDER BY event_time) AS quiet
    FROM mentions
    WHERE is_start AND event_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (quiet > INTERVAL 30 MINUTE) OVER (PARTITION BY station_id ORDER BY event_time) AS spell
    FROM departures
)
SELECT station_id, min(event_time) AS first_at, max(event_time) AS last_at, count(*) AS departures
FROM numbered
GROUP BY station_id, spell
