WITH kept AS (
    SELECT *, floor((line_no - 1) / 10000)::BIGINT AS chunk_no
    FROM ($parsed_raw_trips)
    QUALIFY row_number() OVER (
        PARTITION BY file_id, chunk_no, origin_coord, destination_coord, datetime
        ORDER BY line_no) = 1
), chunks AS (
    SELECT file_id, chunk_no,
        regexp_replace(file_name, '\.csv\z', '') AS stem,
        strftime(arrived_at, '_%m_%d_%Y_') || chunk_no AS suffix,
        count(*) AS trips,
        count(DISTINCT (region, week(trip_time)))
            FILTER (region IS NOT NULL AND trip_time IS NOT NULL) AS weeks
    FROM kept JOIN drop_files USING (file_id)
    WHERE file_id NOT IN (SELECT file_id FROM kept WHERE bad_time)
    GROUP BY ALL
)
SELECT file_id, chunk_no, 'trips' AS kind, stem || suffix AS label, trips AS row_count FROM chunks
UNION ALL
SELECT file_id, chunk_no, 'weekly', stem || '_df_week_of_year_by_area' || suffix, weeks FROM chunks
