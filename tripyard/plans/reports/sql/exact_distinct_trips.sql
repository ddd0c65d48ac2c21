-- The true counts that the sketches estimate.
SELECT region, month, count(DISTINCT (origin_coord, destination_coord, datetime)) AS trips
FROM (SELECT *, date_trunc('month', trip_time)::DATE AS month FROM ($parsed_raw_trips))
WHERE region IS NOT NULL AND trip_time IS NOT NULL
GROUP BY ROLLUP (region, month)
HAVING count(*) > 0
