WITH expected AS (
    SELECT unnest(['NY', 'JC']) AS city, strftime(month, '%Y%m') AS yyyymm
    FROM generate_series(DATE '2024-01-01', DATE '2026-04-01', INTERVAL 1 MONTH) months(month)
)
SELECT city, yyyymm,
    format(if(city = 'NY', '{}-bikeshare-tripdata.zip', 'JC-{}-bikeshare-tripdata.csv.gz'), yyyymm) AS expected_file
FROM (SELECT * FROM expected EXCEPT SELECT city, file_month FROM raw_trips)
