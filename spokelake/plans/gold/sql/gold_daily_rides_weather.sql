SELECT city, day, rides, member_rides, casual_rides, tmax / 10 AS tmax_c, tmin / 10 AS tmin_c, prcp / 10 AS prcp_mm
FROM (
    SELECT city, start_time::DATE AS day, count(*) AS rides,
        count(*) FILTER (rider = 'member') AS member_rides, count(*) FILTER (rider = 'casual') AS casual_rides
    FROM current_rows
    WHERE start_time IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN city_weather USING (city, day)
