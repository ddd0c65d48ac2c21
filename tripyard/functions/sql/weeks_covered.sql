-- The ISO weeks from the warehouse's earliest trip to its latest.
SELECT coalesce((max(monday) - min(monday)) // 7 + 1, 0)
FROM (SELECT date_trunc('week', datetime)::DATE AS monday FROM trips_ldw)
