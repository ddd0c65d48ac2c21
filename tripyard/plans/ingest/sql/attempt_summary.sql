SELECT file_id,
    CASE
        WHEN count(attempt_id) = 0 THEN 'waiting'
        WHEN bool_or(task_name = 'load_counts' AND outcome = 'success') THEN 'finished'
        WHEN last(outcome = 'failed' AND try_no >= 3 ORDER BY started_at, attempt_id) THEN 'failed'
        ELSE 'running'
    END AS status,
    count(attempt_id) AS attempts,
    count(*) FILTER (outcome = 'failed') AS failures,
    coalesce(sum(duration_s), 0) AS busy_s,
    last(task_name ORDER BY started_at, attempt_id) AS last_task,
    last(error_message ORDER BY started_at, attempt_id) FILTER (outcome = 'failed') AS last_error
FROM drop_files LEFT JOIN (SELECT DISTINCT * FROM ingest_attempts) USING (file_id)
GROUP BY file_id
