WITH calendar AS (
    SELECT city, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM daily_rides GROUP BY city
),
days AS (SELECT city, day, coalesce(rides, 0) AS rides FROM calendar LEFT JOIN daily_rides USING (city, day))
SELECT city, day, rides, median(rides::DOUBLE) OVER weeks_before AS baseline,
    CASE WHEN 3 * rides < baseline THEN 'low' WHEN rides > 2 * baseline THEN 'high' ELSE 'normal' END AS verdict
FROM days
WINDOW weeks_before AS (PARTITION BY city, isodow(day) ORDER BY day ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER weeks_before = 8
