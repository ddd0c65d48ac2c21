SELECT region, weekofyear,
    count(*) FILTER (is_trip) AS true_count,
    count(*) FILTER (NOT is_trip) AS partial_rows,
    coalesce(sum(part), 0)::BIGINT AS partial_sum,
    partial_sum - true_count AS difference,
    CASE
        WHEN partial_rows = 0 THEN 'missing'
        WHEN true_count = 0 THEN 'orphan'
        WHEN difference = 0 THEN 'equal'
        WHEN difference > 0 THEN 'over'
        ELSE 'under'
    END AS status
FROM (
    SELECT region, week(datetime)::INTEGER AS weekofyear, true AS is_trip, NULL AS part
    FROM trips_ldw
    UNION ALL
    SELECT region, weekofyear, false, count FROM trips_by_area_ldw
)
WHERE region IS NOT NULL AND weekofyear IS NOT NULL
GROUP BY region, weekofyear
