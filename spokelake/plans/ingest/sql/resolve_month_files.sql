WITH archives AS (SELECT *, regexp_extract(path, '(?s)^(.*)/', 1) AS folder FROM current_files WHERE stage = 'trips'),
expected AS (
    SELECT folder,
        strftime(unnest(generate_series(DATE '2024-01-01', DATE '2026-04-01', INTERVAL 1 MONTH)), '%Y%m') AS yyyymm
    FROM (SELECT DISTINCT folder FROM archives)
)
SELECT e.folder, e.yyyymm, coalesce(a.name, b.name) AS archive, coalesce(a.modified_at, b.modified_at) AS modified_at
FROM expected e
LEFT JOIN archives a ON a.folder = e.folder AND a.name = 'JC-' || e.yyyymm || '-bikeshare-tripdata.csv.zip'
LEFT JOIN archives b ON b.folder = e.folder AND b.name = 'JC-' || e.yyyymm || '-bikeshare-tripdata.zip'
