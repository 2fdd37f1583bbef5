-- Every delivered line as it stands, split at other separators, and split around stray quotes.
-- uses: split_lines
SELECT line_id, file_name, is_header, 0 AS rank, NULL::VARCHAR AS repair, fields
FROM split_lines
UNION ALL
SELECT line_id, file_name, is_header, rank, 'separator', [
    if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
    FOR field IN regexp_extract_all(body || sign, one_field, 1)
]
FROM (
    SELECT *, '("(?:[^"]|"")*"|[^"' || sign || ']*)[' || sign || ']' AS one_field
    FROM (SELECT *, unnest([1, 2, 3]) AS rank, unnest([';', E'\t', '|']) AS sign FROM split_lines)
)
WHERE if(contains(body, sign), regexp_full_match(body || sign, '(' || one_field || ')*'), false)
UNION ALL
SELECT line_id, file_name, is_header, 4, 'stray_quote', [
    if(regexp_full_match(field, '"([^"]|"")*"'), replace(field[2:-2], '""', '"'), trim(field, '"'))
    FOR field IN regexp_extract_all(body || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
]
FROM split_lines
WHERE fields IS NULL
