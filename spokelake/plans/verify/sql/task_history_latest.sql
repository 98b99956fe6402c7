SELECT * FROM task_runs
WHERE regexp_matches(name, '[Tt][Ss][Kk]')
ORDER BY scheduled_time DESC, run_id, name, attempt
LIMIT 20
