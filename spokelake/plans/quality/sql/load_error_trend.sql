WITH attempts AS (
    SELECT DISTINCT *, date_trunc('month', last_load_time)::DATE AS month,
        regexp_replace(first_error_message, '\d+', 'N', 'g') AS kind
    FROM bronze_history
)
SELECT target_table AS table_name, month, count(*) AS attempts,
    count(*) FILTER (status = 'LOAD_FAILED') AS failed_attempts,
    sum(coalesce(row_parsed, 0))::BIGINT AS row_parsed,
    sum(coalesce(error_count, 0))::BIGINT AS error_count,
    first(kind ORDER BY uses DESC, kind) FILTER (kind IS NOT NULL) AS commonest_error
FROM (SELECT *, count(*) OVER (PARTITION BY target_table, month, kind) AS uses FROM attempts)
GROUP BY target_table, month
