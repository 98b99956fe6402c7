WITH calendar AS (
    SELECT station_id, element, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM observations
    WHERE element IN ('TMAX', 'TMIN')
    GROUP BY station_id, element
)
SELECT c.station_id, c.element, c.day,
    CASE WHEN a.day = c.day THEN a.value
        WHEN b.day - a.day <= 8 THEN a.value + (b.value::DOUBLE - a.value) * (c.day - a.day) / (b.day - a.day)
    END / 10 AS value_c,
    CASE WHEN a.day = c.day THEN 'observed' WHEN b.day - a.day <= 8 THEN 'filled' ELSE 'missing' END AS origin
FROM calendar c
ASOF JOIN observations a ON a.station_id = c.station_id AND a.element = c.element AND c.day >= a.day
ASOF JOIN observations b ON b.station_id = c.station_id AND b.element = c.element AND c.day <= b.day
