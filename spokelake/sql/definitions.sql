WITH
raw_trips AS (
    SELECT 'NY' AS city, *, substr(source_file, 1, 6) AS file_month FROM trips_ny
    UNION ALL
    SELECT 'JC', *, substr(source_file, 4, 6) FROM trips_jc
),
-- Every raw trip row with its well-formed times and positions; the others are null.
trips AS (
    SELECT *,
        lower(trim(rideable_type, ' ')) AS bike,
        lower(trim(member_casual, ' ')) AS rider,
        CASE WHEN regexp_full_match(started_at, '(19|20)\d\d-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            THEN try_cast(started_at AS TIMESTAMP) END AS start_time,
        CASE WHEN regexp_full_match(ended_at, '(19|20)\d\d-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            THEN try_cast(ended_at AS TIMESTAMP) END AS end_time,
        (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_s,
        CASE WHEN regexp_full_match(start_lat, '-?\d+(\.\d+)?') THEN try_cast(start_lat AS DOUBLE) END AS y1,
        CASE WHEN regexp_full_match(start_lng, '-?\d+(\.\d+)?') THEN try_cast(start_lng AS DOUBLE) END AS x1,
        CASE WHEN regexp_full_match(end_lat, '-?\d+(\.\d+)?') THEN try_cast(end_lat AS DOUBLE) END AS y2,
        CASE WHEN regexp_full_match(end_lng, '-?\d+(\.\d+)?') THEN try_cast(end_lng AS DOUBLE) END AS x2,
        CASE WHEN abs(y1) <= 90 AND abs(x1) <= 180 AND (y1 <> 0 OR x1 <> 0) THEN {lat: y1, lng: x1} END AS origin,
        CASE WHEN abs(y2) <= 90 AND abs(x2) <= 180 AND (y2 <> 0 OR x2 <> 0) THEN {lat: y2, lng: x2} END AS target
    FROM raw_trips
),
-- The rows of a ride in order of precedence. The first is its current row.
ranked_trips AS (
    SELECT *, row_number() OVER (
        PARTITION BY city, ride_id
        ORDER BY load_ts DESC, rideable_type DESC NULLS LAST, started_at DESC NULLS LAST, ended_at DESC NULLS LAST,
            start_station_name DESC NULLS LAST, start_station_id DESC NULLS LAST,
            end_station_name DESC NULLS LAST, end_station_id DESC NULLS LAST,
            start_lat DESC NULLS LAST, start_lng DESC NULLS LAST, end_lat DESC NULLS LAST, end_lng DESC NULLS LAST,
            member_casual DESC NULLS LAST, source_file DESC
    ) AS precedence
    FROM trips
),
current_rows AS (SELECT * FROM ranked_trips WHERE precedence = 1 AND ride_id IS NOT NULL),
rides AS (SELECT * FROM current_rows WHERE end_time > start_time),
daily_rides AS (
    SELECT city, start_time::DATE AS day, count(DISTINCT ride_id) AS rides
    FROM trips
    WHERE ride_id IS NOT NULL AND start_time IS NOT NULL
    GROUP BY ALL
),
-- Each raw trip row mentions two stations.
mentions AS (
    SELECT start_station_id AS station_id, start_station_name AS station_name, origin AS point,
        start_time AS event_time, true AS is_start
    FROM trips WHERE start_station_id IS NOT NULL
    UNION ALL
    SELECT end_station_id, end_station_name, target, end_time, false FROM trips WHERE end_station_id IS NOT NULL
),
stations AS (
    SELECT station_id,
        first(station_name ORDER BY uses DESC, station_name) FILTER (station_name IS NOT NULL) AS station_name,
        count(DISTINCT station_name) AS name_variants,
        median(point.lat) AS lat,
        median(point.lng) AS lng,
        count(*) FILTER (is_start) AS departures,
        count(*) FILTER (NOT is_start) AS arrivals
    FROM (SELECT *, count(*) OVER (PARTITION BY station_id, station_name) AS uses FROM mentions)
    GROUP BY station_id
),
-- The weather value that counts per station, day and element.
observations AS (
    SELECT station_id, element, load_ts, m_flag IS NOT DISTINCT FROM 'T' AS is_trace,
        try_strptime(observation_date, '%Y%m%d')::DATE AS day,
        try_cast(data_value AS INTEGER) AS value
    FROM weather_year
    WHERE station_id IS NOT NULL AND element IS NOT NULL AND q_flag IS NULL
        AND regexp_full_match(observation_date, '(19|20)\d{6}') AND day IS NOT NULL
        AND regexp_full_match(data_value, '-?\d{1,9}') AND value <> -9999
    QUALIFY row_number() OVER (
        PARTITION BY station_id, observation_date, element ORDER BY load_ts DESC, value DESC, is_trace DESC
    ) = 1
),
city_weather AS (
    SELECT CASE station_id WHEN 'USW00094728' THEN 'NY' ELSE 'JC' END AS city, day,
        max(value) FILTER (element = 'TMAX') AS tmax,
        max(value) FILTER (element = 'TMIN') AS tmin,
        max(value) FILTER (element = 'PRCP') AS prcp
    FROM observations
    WHERE station_id IN ('USW00094728', 'USW00014734')
    GROUP BY ALL
),
-- The last upload of each staged file, and the table that it loads into.
current_files AS (
    SELECT *,
        string_split(path, '/')[-1] AS name,
        regexp_full_match(name, '202[4-9][0-9]{2}-bikeshare-tripdata\.zip') AS ny,
        regexp_full_match(name, '(?s).*JC-202[4-9][0-9]{2}-bikeshare-tripdata\.csv\.gz') AS jc,
        regexp_full_match(name, '(?s).*202[4-6]\.csv\.gz') AS weather,
        CASE WHEN ny AND stage = 'trips' THEN 'trips_ny'
            WHEN jc AND stage = 'landing' THEN 'trips_jc'
            WHEN weather AND stage = 'weather_year' THEN 'weather_year' END AS target_table
    FROM stage_files
    QUALIFY row_number() OVER (PARTITION BY stage, path ORDER BY modified_at DESC, file_id DESC) = 1
),
bronze_history AS (
    SELECT *, lower(substr(table_name, 8)) AS target_table
    FROM load_history
    WHERE lower(table_name) IN ('bronze.trips_ny', 'bronze.trips_jc', 'bronze.weather_year')
)
