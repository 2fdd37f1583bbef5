-- Every delivered line with its unquoted fields, which are null if it is wrongly quoted.
SELECT
    *,
    CASE WHEN regexp_full_match(body, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') THEN [
        if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(body || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
FROM (
    SELECT *, if(is_header AND starts_with(line_text, chr(65279)), line_text[2:], line_text) AS body
    FROM (
        SELECT *, line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header
        FROM extract_lines
    )
)
