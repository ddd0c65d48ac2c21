-- The tested forecast without its model: the latest four weeks, their counts and the baseline.
WITH counted AS (
    SELECT region, date_trunc('week', datetime)::DATE AS monday,
        max(date_trunc('week', datetime)::DATE) OVER () - 21 AS first_test
    FROM trips_ldw
    WHERE region IS NOT NULL AND datetime IS NOT NULL
)
SELECT region, week_start, count(*) FILTER (monday = week_start) AS actual,
    count(*) FILTER (first_test - monday BETWEEN 7 AND 56) / 8 AS baseline
FROM (SELECT *, first_test + unnest([0, 7, 14, 21]) AS week_start FROM counted)
GROUP BY region, week_start
HAVING bool_or(monday < first_test)
