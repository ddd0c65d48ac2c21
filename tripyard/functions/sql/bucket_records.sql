-- The records of the bucket's waiting CSV objects.
SELECT object_key, line_no,
    texts[list_position(header_names, 'region')] AS region,
    texts[list_position(header_names, 'origin_coord')] AS origin_coord,
    texts[list_position(header_names, 'destination_coord')] AS destination_coord,
    texts[list_position(header_names, 'datetime')] AS datetime,
    texts[list_position(header_names, 'datasource')] AS datasource
FROM (
    SELECT *, [
        CASE WHEN field NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan') THEN field END
        FOR field IN fields
    ] AS texts
    FROM ($classified_lines)
)
WHERE line_class IN ('too_few', 'complete')
    AND starts_with(object_key, 'consume/') AND ends_with(object_key, '.csv')
