SELECT city, source_file, count(DISTINCT load_ts) AS loads, kept_load_ts, count(*) AS rows_before,
    count(*) FILTER (load_ts = kept_load_ts) AS rows_after
FROM (SELECT *, max(load_ts) OVER (PARTITION BY city, source_file) AS kept_load_ts FROM raw_trips)
GROUP BY ALL
