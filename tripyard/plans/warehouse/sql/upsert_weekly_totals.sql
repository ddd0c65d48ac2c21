SELECT region, date_trunc('week', datetime)::DATE AS week_start,
    count(*) FILTER (NOT is_new) AS previous, count(*) FILTER (is_new) AS added, count(*) AS total
FROM (
    SELECT region, datetime, false AS is_new FROM trips_ldw
    UNION ALL
    SELECT region, datetime, true FROM ($unseen_staged_trips)
)
WHERE region IS NOT NULL AND datetime IS NOT NULL
GROUP BY ALL
