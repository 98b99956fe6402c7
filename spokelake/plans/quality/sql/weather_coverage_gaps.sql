SELECT station_id, element, day + 1 AS gap_start,
    lead(day) OVER (PARTITION BY station_id, element ORDER BY day) - 1 AS gap_end,
    (gap_end - day)::INTEGER AS missing_days
FROM observations
WHERE element IN ('TMAX', 'TMIN', 'PRCP')
QUALIFY missing_days > 0
