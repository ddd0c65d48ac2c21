-- Every line of the bucket with its values, its file's header names and its class.
WITH trimmed AS (
    SELECT object_key, line_no,
        regexp_replace(
            CASE WHEN line_no = 1 AND starts_with(line_text, chr(65279))
                THEN substr(line_text, 2) ELSE line_text END, '\r\z', '') AS line
    FROM csv_lines
), split AS (
    SELECT *,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM trimmed
)
SELECT body.object_key, body.line_no, body.fields, coalesce(head.fields, []) AS header_names,
    CASE
        WHEN body.line_no = 1 THEN 'header'
        WHEN body.line = '' THEN 'blank'
        WHEN body.line = head.line THEN 'repeated_header'
        WHEN body.fields IS NULL THEN 'bad_quoting'
        WHEN len(body.fields) > len(header_names) THEN 'too_many'
        WHEN len(body.fields) < len(header_names) THEN 'too_few'
        ELSE 'complete'
    END AS line_class
FROM split AS body
LEFT JOIN (SELECT * FROM split WHERE line_no = 1 AND line <> '') AS head USING (object_key)
