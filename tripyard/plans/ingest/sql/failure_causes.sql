SELECT task_name,
    regexp_replace(regexp_replace(error_message, '\n[ \t][^\n]*', '', 'g'),
        '[0-9]+', '#', 'g') AS cause,
    count(DISTINCT attempt_id) AS failures,
    count(DISTINCT file_id) AS files,
    count(DISTINCT attempt_id) FILTER (try_no >= 3) AS final_failures,
    max(started_at) AS last_seen
FROM ingest_attempts
WHERE outcome = 'failed'
GROUP BY ALL
