SELECT file_month AS yyyymm,
    nullif(count(*) FILTER (city = 'JC'), 0) AS jc,
    nullif(count(*) FILTER (city = 'NY'), 0) AS manhattan,
    jc + manhattan AS total
FROM raw_trips
GROUP BY file_month
