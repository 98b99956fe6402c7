SELECT station_id, observation_date, element, data_value, q_flag, load_ts, count(*) OVER same_key AS deliveries
FROM weather_year
WHERE station_id IS NOT NULL AND observation_date IS NOT NULL AND element IS NOT NULL
WINDOW same_key AS (PARTITION BY station_id, observation_date, element)
QUALIFY row_number() OVER (same_key ORDER BY load_ts DESC, data_value DESC NULLS LAST, q_flag DESC NULLS LAST) = 1
