-- Every delivered line with its fields and status. The letters of a layout stand for its fields:
-- K a text key, t other text, L a 64-bit key, l a 64-bit number, i a 32-bit number, d a decimal.
WITH layouts(feed, layout) AS (VALUES
    ('studentInfo', 'KKLtttttiitt'), ('studentRegistration', 'KKLii'),
    ('studentAssessment', 'LLiid'), ('studentVle', 'KKLLil')
), tokenized AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS tokens
    FROM csv_lines LEFT JOIN layouts USING (feed)
), unquoted AS (
    SELECT *, [nullif(if(token[1] = '"', replace(token[2:-2], '""', '"'), token), '')
               FOR token IN tokens] AS fields
    FROM tokenized
)
SELECT line_id, feed, file_name, line_no, fields, CASE
    WHEN layout IS NULL THEN 'unknown_feed'
    WHEN line_no = 1 THEN 'header'
    WHEN line_text IS NULL OR line_text = '' THEN 'blank'
    WHEN len(fields) != len(layout) OR array_to_string(tokens, ',') != line_text THEN 'bad_shape'
    WHEN list_bool_or([field IS NOT NULL AND NOT CASE lower(layout[i])
            WHEN 'i' THEN regexp_full_match(field, '-?[0-9]+')
                          AND try_cast(field AS INT) IS NOT NULL
            WHEN 'l' THEN regexp_full_match(field, '-?[0-9]+')
                          AND try_cast(field AS BIGINT) IS NOT NULL
            WHEN 'd' THEN regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?')
                          AND coalesce(isfinite(try_cast(field AS DOUBLE)), false)
            ELSE true END FOR field, i IN fields]) THEN 'bad_number'
    WHEN list_bool_or([field IS NULL AND layout[i] IN ('K', 'L') FOR field, i IN fields])
        THEN 'missing_key'
    ELSE 'ok' END AS status
FROM unquoted
