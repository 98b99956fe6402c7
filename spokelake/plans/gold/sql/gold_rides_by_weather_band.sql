WITH bands AS (
    SELECT city, (floor(tmax / 50) * 5)::INTEGER AS temp_from_c,
        CASE WHEN prcp <= 0 THEN 'dry' WHEN prcp < 100 THEN 'light' ELSE 'heavy' END AS rain,
        count(*) AS days, avg(rides) AS avg_rides
    FROM daily_rides JOIN city_weather USING (city, day)
    WHERE tmax IS NOT NULL AND prcp IS NOT NULL
    GROUP BY ALL
)
SELECT b.*, b.avg_rides / dry.avg_rides AS vs_dry
FROM bands b LEFT JOIN bands dry ON (dry.city, dry.temp_from_c, dry.rain) = (b.city, b.temp_from_c, 'dry')
