SELECT region, week(datetime)::INTEGER AS weekofyear, count(*) AS count
FROM trips_ldw
WHERE region IS NOT NULL AND datetime IS NOT NULL
GROUP BY ALL
