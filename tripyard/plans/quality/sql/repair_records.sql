WITH parts AS (
    SELECT *,
        regexp_extract(trim(datetime, ' '),
            '^(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d\.\d\d\.\d{4})'
            || '(?:[ T](\d\d:\d\d)(?::([0-5]\d)(?:\.\d+)?)?Z?)?\z',
            ['day', 'minutes', 'seconds']) AS written,
        '(?i)^ *(?:point *)?\(? *(-?\d+(?:\.\d+)?)'
            || '(?: *, *(-?\d+(?:\.\d+)?)| +(-?\d+(?:\.\d+)?)(?: +-?\d+(?:\.\d+)?)?) *\)? *\z' AS point
    FROM raw_trips
), times AS (
    SELECT *,
        if(regexp_full_match(trim(datetime, ' '), '\d{10}'),
            make_timestamp(try_cast(datetime AS BIGINT) * 1000000),
            try_strptime(
                written.day || ' ' || coalesce(nullif(written.minutes, ''), '00:00')
                    || ':' || coalesce(nullif(written.seconds, ''), '00'),
                ['%Y-%m-%d %H:%M:%S', '%Y/%m/%d %H:%M:%S', '%d.%m.%Y %H:%M:%S'])) AS meant
    FROM parts
), records AS (
    SELECT file_id, line_no, region, datasource,
        origin_coord AS old_origin, destination_coord AS old_destination, datetime AS old_time,
        regexp_replace(origin_coord, point, 'POINT (\1 \2\3)') AS origin_coord,
        regexp_replace(destination_coord, point, 'POINT (\1 \2\3)') AS destination_coord,
        if(year(meant) > 0, meant::VARCHAR, datetime) AS datetime
    FROM times
)
SELECT file_id, line_no, region, origin_coord, destination_coord, datetime, datasource,
    concat_ws(',',
        if(origin_coord != old_origin, 'origin_coord', NULL),
        if(destination_coord != old_destination, 'destination_coord', NULL),
        if(datetime != old_time, 'datetime', NULL)) AS repaired,
    CASE WHEN bad_time THEN 'bad_time' WHEN long_region THEN 'long_region'
        WHEN long_datasource THEN 'long_datasource' WHEN long_point THEN 'long_point' END AS problem
FROM ($parsed_records)
WHERE repaired != ''
