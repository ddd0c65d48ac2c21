SELECT *,
    (epoch_us(coalesce(resumed_at, (SELECT max(datetime) FROM trips_ldw))) - epoch_us(silent_from))
        // 1000000 AS gap_s
FROM (
    SELECT datasource, datetime AS silent_from,
        lead(datetime) OVER (PARTITION BY datasource ORDER BY datetime) AS resumed_at
    FROM (SELECT DISTINCT datasource, datetime FROM trips_ldw)
    WHERE datasource IS NOT NULL AND datetime IS NOT NULL
)
WHERE gap_s > 86400
