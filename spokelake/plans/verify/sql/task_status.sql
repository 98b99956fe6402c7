SELECT database_name, name,
    last(state ORDER BY scheduled_time, run_id, attempt) FILTER (state <> 'SCHEDULED') AS last_state,
    max(scheduled_time) FILTER (state <> 'SCHEDULED') AS last_run_at,
    max(scheduled_time) FILTER (state = 'SUCCEEDED') AS last_success_at,
    min(scheduled_time) FILTER (state = 'SCHEDULED') AS next_run_at
FROM task_runs
GROUP BY ALL
