SELECT *, (DATE '2026-04-13' - last_load_ts::DATE)::INTEGER AS days_since
FROM (
    SELECT 'trips_ny' AS table_name, max(load_ts) AS last_load_ts FROM trips_ny WHERE load_ts <= '2026-04-13'
    UNION ALL
    SELECT 'trips_jc', max(load_ts) FROM trips_jc WHERE load_ts <= '2026-04-13'
    UNION ALL
    SELECT 'weather_year', max(load_ts) FROM weather_year WHERE load_ts <= '2026-04-13'
)
