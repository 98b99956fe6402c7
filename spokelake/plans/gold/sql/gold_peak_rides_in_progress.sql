WITH events AS (
    SELECT city, start_time AS moment, 1 AS change FROM rides
    UNION ALL
    SELECT city, end_time, -1 FROM rides
    UNION ALL
    SELECT city, start_time::DATE::TIMESTAMP, 0 FROM rides
)
SELECT city, moment::DATE AS day, count(*) FILTER (change = 1) AS rides_started, max(in_progress)::BIGINT AS peak_rides,
    first(moment ORDER BY in_progress DESC, moment) AS peak_at
FROM (SELECT *, sum(change) OVER (PARTITION BY city ORDER BY moment) AS in_progress FROM events)
GROUP BY city, day
HAVING rides_started > 0
