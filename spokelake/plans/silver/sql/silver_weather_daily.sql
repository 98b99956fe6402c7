SELECT station_id, day,
    max(value / 10) FILTER (element = 'TMAX') AS tmax_c,
    max(value / 10) FILTER (element = 'TMIN') AS tmin_c,
    max(value / 10) FILTER (element = 'PRCP') AS prcp_mm,
    max(value::DOUBLE) FILTER (element = 'SNOW') AS snow_mm,
    max(value::DOUBLE) FILTER (element = 'SNWD') AS snow_depth_mm,
    max(value / 10) FILTER (element = 'AWND') AS wind_ms
FROM observations
WHERE element IN ('TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD', 'AWND')
GROUP BY ALL
