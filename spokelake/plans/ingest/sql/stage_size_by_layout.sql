SELECT
    CASE WHEN name_stage LIKE '%by_year%' THEN 'BY_YEAR'
        WHEN name_stage LIKE '%by_station%' THEN 'BY_STATION' END AS stage,
    round(sum(CASE WHEN regexp_full_match(size, '\d{1,15}(\.\d{0,6})?')
        THEN size::DECIMAL(21, 6) END))::BIGINT AS total_mb
FROM bucket_listing
WHERE listed_stage = 'weather_year' AND regexp_full_match(name_stage, '(?s).*(2024|2025|2026).csv.gz')
    OR listed_stage = 'weather_station' AND regexp_full_match(name_stage, '(?s).*(USW00094728|USW00014734)\.csv\.gz')
GROUP BY ALL
