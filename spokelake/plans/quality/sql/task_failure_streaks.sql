WITH last_attempts AS (
    SELECT * FROM task_runs QUALIFY row_number() OVER (PARTITION BY run_id, name ORDER BY attempt DESC) = 1
),
runs AS (
    SELECT *, count(*) FILTER (state = 'SUCCEEDED') OVER in_order AS successes,
        lead(scheduled_time) OVER in_order AS next_time
    FROM last_attempts
    WHERE state IN ('SUCCEEDED', 'FAILED')
    WINDOW in_order AS (PARTITION BY database_name, name ORDER BY scheduled_time, run_id)
)
SELECT database_name, name, first(run_id ORDER BY scheduled_time, run_id) AS first_run_id,
    min(scheduled_time) AS first_failed_at, max(scheduled_time) AS last_failed_at, count(*) AS failed_runs,
    last(next_time ORDER BY scheduled_time, run_id) AS recovered_at
FROM runs
WHERE state = 'FAILED'
GROUP BY database_name, name, successes
