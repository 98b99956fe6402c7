WITH latest AS (
    SELECT *
    FROM (SELECT true AS by_year, * FROM weather_year UNION ALL SELECT false, * FROM weather_station)
    WHERE station_id IS NOT NULL AND element IS NOT NULL
        AND regexp_full_match(observation_date, '202[4-6]\d{4}')
        AND try_strptime(observation_date, '%Y%m%d') IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY by_year, station_id, observation_date, element ORDER BY load_ts DESC, data_value DESC NULLS LAST
    ) = 1
),
y AS (SELECT * FROM latest WHERE by_year),
s AS (SELECT * FROM latest WHERE NOT by_year)
SELECT station_id, observation_date[1:4]::INTEGER AS year,
    count(*) FILTER (s.by_year IS NULL) AS only_by_year,
    count(*) FILTER (y.by_year IS NULL) AS only_by_station,
    count(*) FILTER (y.by_year <> s.by_year AND y.data_value IS NOT DISTINCT FROM s.data_value) AS equal_values,
    count(*) FILTER (y.by_year <> s.by_year AND y.data_value IS DISTINCT FROM s.data_value) AS different_values
FROM y FULL JOIN s USING (station_id, observation_date, element)
WHERE station_id IN (SELECT station_id FROM y INTERSECT SELECT station_id FROM s)
GROUP BY ALL
