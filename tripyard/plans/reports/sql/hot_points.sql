SELECT side, point, count(*) AS records_estimate
FROM raw_trips UNPIVOT (
    point FOR side IN (origin_coord AS 'origin', destination_coord AS 'destination'))
GROUP BY side, point
QUALIFY count(*) * 1000 >= sum(count(*)) OVER (PARTITION BY side)
