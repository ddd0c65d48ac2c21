SELECT task_name, outcome, count(*) AS attempts, sum(duration_s) AS total_s,
    list(duration_s ORDER BY duration_s)[(count(*) + 1) // 2] AS median_s,
    list(duration_s ORDER BY duration_s)[(95 * count(*) + 99) // 100] AS p95_s
FROM (SELECT DISTINCT * FROM ingest_attempts)
WHERE duration_s IS NOT NULL
GROUP BY task_name, outcome
