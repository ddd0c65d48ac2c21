SELECT object_key, len(header_names)::INTEGER AS header_fields,
    coalesce(array_to_string([
        wanted
        FOR wanted IN ['region', 'origin_coord', 'destination_coord', 'datetime', 'datasource']
        IF NOT list_contains(header_names, wanted)
    ], ','), '') AS missing_columns,
    count(*) FILTER (line_class = 'blank') AS blank,
    count(*) FILTER (line_class = 'repeated_header') AS repeated_header,
    count(*) FILTER (line_class = 'bad_quoting') AS bad_quoting,
    count(*) FILTER (line_class = 'too_many') AS too_many,
    count(*) FILTER (line_class = 'too_few') AS too_few,
    count(*) FILTER (line_class = 'complete') AS complete
FROM ($classified_lines)
GROUP BY object_key, header_names
