SELECT station_id, day AS observation_date, element, value, is_trace, load_ts
FROM observations
WHERE station_id IN ('USW00094728', 'USW00094789', 'USW00014734')
