SELECT datasource, count(*) AS records,
    count(*) FILTER (lag_s < 0) AS ahead,
    count(*) FILTER (lag_s > 86400) AS over_a_day,
    count(*) FILTER (trip_time < date_trunc('week', arrived_at)) AS past_week,
    list(lag_s ORDER BY lag_s)[(count(*) + 1) // 2] AS median_lag_s,
    list(lag_s ORDER BY lag_s)[(95 * count(*) + 99) // 100] AS p95_lag_s,
    max(lag_s) AS max_lag_s
FROM (
    SELECT *, (epoch_us(date_trunc('second', arrived_at)) - epoch_us(trip_time)) // 1000000 AS lag_s
    FROM ($parsed_raw_trips) JOIN drop_files USING (file_id)
    WHERE trip_time IS NOT NULL
)
GROUP BY datasource
