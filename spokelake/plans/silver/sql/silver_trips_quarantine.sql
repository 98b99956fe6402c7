SELECT city, ride_id, started_at, ended_at, source_file, load_ts,
    CASE WHEN ride_id IS NULL THEN 'no_ride_id' WHEN precedence > 1 THEN 'superseded'
        WHEN duration_s IS NULL THEN 'bad_time' WHEN duration_s <= 0 THEN 'not_after_start' END AS reason
FROM ranked_trips
WHERE reason IS NOT NULL
