WITH days AS (
    SELECT *, date_trunc('month', day)::DATE AS month FROM observations WHERE element IN ('TMAX', 'TMIN', 'PRCP')
),
dry_days AS (
    SELECT station_id, month, day - (row_number() OVER (PARTITION BY station_id ORDER BY day))::INTEGER AS spell
    FROM days WHERE element = 'PRCP' AND value = 0
),
spells AS (
    SELECT station_id, month, max(length) AS longest
    FROM (SELECT *, count(*) AS length FROM dry_days GROUP BY ALL)
    GROUP BY ALL
)
SELECT station_id, month, count(DISTINCT day)::INTEGER AS days_reported,
    avg(value) FILTER (element = 'TMAX') / 10 AS avg_tmax_c,
    min(value) FILTER (element = 'TMIN') / 10 AS min_tmin_c,
    sum(value) FILTER (element = 'PRCP') / 10 AS prcp_mm,
    (count(*) FILTER (element = 'PRCP' AND value > 0))::INTEGER AS wet_days,
    coalesce(max(longest), 0)::INTEGER AS longest_dry_spell
FROM days LEFT JOIN spells USING (station_id, month)
GROUP BY station_id, month
