-- The relation "records" with its parsed time, its point halves and the load rules it breaks.
SELECT *,
    bad_time OR long_region OR long_datasource OR long_point AS is_bad
FROM (
    SELECT * EXCLUDE (origin, destination),
        datetime IS NOT NULL AND trip_time IS NULL AS bad_time,
        coalesce(length(region) > 10, false) AS long_region,
        coalesce(length(datasource) > 100, false) AS long_datasource,
        coalesce(greatest(length(lat_origin), length(long_origin),
            length(lat_destination), length(long_destination)) > 100, false) AS long_point
    FROM (
        SELECT *,
            split_part(origin, ' ', 1) AS lat_origin,
            CASE WHEN contains(origin, ' ')
                THEN substr(origin, strpos(origin, ' ') + 1) END AS long_origin,
            split_part(destination, ' ', 1) AS lat_destination,
            CASE WHEN contains(destination, ' ')
                THEN substr(destination, strpos(destination, ' ') + 1) END AS long_destination
        FROM (
            SELECT *,
                CASE WHEN NOT starts_with(datetime, '0000') AND regexp_full_match(datetime,
                        '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                    THEN try_cast(datetime AS TIMESTAMP) END AS trip_time,
                replace(replace(origin_coord, 'POINT (', ''), ')', '') AS origin,
                replace(replace(destination_coord, 'POINT (', ''), ')', '') AS destination
            FROM records
        )
    )
)
