SELECT station_id, count(*) FILTER (is_start) AS departures, count(*) FILTER (NOT is_start) AS arrivals,
    arrivals - departures AS net_inflow, max(event_time) AS last_event_at,
    first(if(is_start, 'departure', 'arrival') ORDER BY event_time DESC, is_start) AS last_event,
    count(DISTINCT event_time::DATE)::INTEGER AS active_days
FROM mentions
WHERE event_time IS NOT NULL
GROUP BY station_id
