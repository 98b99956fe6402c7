WITH monthly_names AS (
    SELECT station_id, date_trunc('month', event_time)::DATE AS valid_from, station_name
    FROM mentions
    WHERE is_start AND station_name IS NOT NULL AND event_time IS NOT NULL
    GROUP BY station_id, valid_from, station_name
    QUALIFY row_number() OVER (PARTITION BY station_id, valid_from ORDER BY count(*) DESC, station_name) = 1
),
renamings AS (
    SELECT * FROM monthly_names
    QUALIFY station_name IS DISTINCT FROM lag(station_name) OVER (PARTITION BY station_id ORDER BY valid_from)
)
SELECT station_id, (row_number() OVER in_order)::INTEGER AS version, station_name, valid_from,
    lead(valid_from) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM renamings
WINDOW in_order AS (PARTITION BY station_id ORDER BY valid_from)
