UNPIVOT (
    SELECT (SELECT count(*) FROM trips_ny) AS trips_ny,
        (SELECT count(*) FROM trips_jc) AS trips_jc,
        (SELECT count(*) FROM weather_year) AS weather_year
) ON * INTO NAME tabla VALUE filas
