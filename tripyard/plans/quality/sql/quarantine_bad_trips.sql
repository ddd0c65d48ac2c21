WITH judged AS (
    SELECT file_id, line_no, bad_time, long_region, long_datasource, long_point,
        region || origin_coord || destination_coord || datetime || datasource IS NULL
            AS missing_value,
        NOT (regexp_full_match(origin_coord, 'POINT \(-?[0-9]+(\.[0-9]+)? -?[0-9]+(\.[0-9]+)?\)')
            AND abs(try_cast(lat_origin AS DOUBLE)) <= 180
            AND abs(try_cast(long_origin AS DOUBLE)) <= 90) AS odd_origin,
        NOT (regexp_full_match(
                destination_coord, 'POINT \(-?[0-9]+(\.[0-9]+)? -?[0-9]+(\.[0-9]+)?\)')
            AND abs(try_cast(lat_destination AS DOUBLE)) <= 180
            AND abs(try_cast(long_destination AS DOUBLE)) <= 90) AS odd_destination
    FROM ($parsed_raw_trips)
)
SELECT file_id, line_no, rule, rule = 'bad_time' OR starts_with(rule, 'long_') AS blocks_load
FROM judged UNPIVOT (is_broken FOR rule IN (bad_time, long_region, long_datasource, long_point,
    missing_value, odd_origin, odd_destination))
WHERE is_broken
