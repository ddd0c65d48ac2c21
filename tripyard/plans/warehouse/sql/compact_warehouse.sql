SELECT *, date_trunc('month', datetime)::DATE AS month, count(*) OVER same_key AS copies
FROM trips_ldw
WINDOW same_key AS (
    PARTITION BY datetime, lat_origin, long_origin, lat_destination, long_destination)
QUALIFY id = min(id) OVER same_key
