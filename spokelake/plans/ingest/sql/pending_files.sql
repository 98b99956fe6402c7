WITH last_attempts AS (
    SELECT * FROM bronze_history
    WHERE status IN ('LOADED', 'PARTIALLY_LOADED', 'LOAD_FAILED')
    QUALIFY last_load_time = max(last_load_time) OVER (PARTITION BY target_table, file_name)
)
SELECT f.target_table AS table_name, f.path AS file_name,
    CASE WHEN count(a.status) = 0 THEN 'new'
        WHEN f.modified_at > max(a.last_load_time) THEN 'changed'
        WHEN bool_and(a.status = 'LOAD_FAILED') THEN 'failed' END AS reason,
    f.modified_at,
    max(a.last_load_time) AS last_attempt
FROM current_files f
LEFT JOIN last_attempts a ON a.target_table = f.target_table AND a.file_name = f.path
WHERE f.target_table IS NOT NULL
GROUP BY f.target_table, f.path, f.modified_at
HAVING reason IS NOT NULL
