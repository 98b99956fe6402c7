SELECT * FROM load_log
ORDER BY run_ts DESC NULLS FIRST, task_name NULLS LAST, outcome NULLS LAST, details NULLS LAST
LIMIT 20
