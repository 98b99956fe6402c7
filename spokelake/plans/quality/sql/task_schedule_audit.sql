WITH weeks AS (
    FROM generate_series(TIMESTAMP '2024-01-07 03:00:00', TIMESTAMP '2026-04-12 03:00:00', INTERVAL 7 DAY) AS sundays(due_at)
),
parents AS (
    SELECT database_name, due_at, run_id, state AS parent_state
    FROM task_runs JOIN weeks ON scheduled_time >= due_at AND scheduled_time < due_at + INTERVAL 7 DAY
    WHERE name = 'TSK_BRONZE_TRIPS'
    QUALIFY row_number() OVER (PARTITION BY database_name, due_at ORDER BY scheduled_time DESC, run_id DESC, attempt DESC) = 1
),
children AS (
    SELECT database_name, run_id, arg_max(state, attempt) AS child_state
    FROM task_runs WHERE name = 'TSK_BRONZE_WEATHER' GROUP BY ALL
)
SELECT database_name, due_at, run_id, parent_state, child_state,
    CASE WHEN parent_state IS NULL THEN 'missed'
        WHEN 'FAILED' IN (parent_state, child_state) THEN 'failed'
        WHEN parent_state = 'SUCCEEDED' AND child_state IN ('SUCCEEDED', 'SKIPPED') THEN 'ok'
        ELSE 'incomplete' END AS verdict
FROM (SELECT database_name, min(due_at) AS first_due FROM parents GROUP BY ALL)
JOIN weeks ON due_at >= first_due
LEFT JOIN parents USING (database_name, due_at)
LEFT JOIN children USING (database_name, run_id)
