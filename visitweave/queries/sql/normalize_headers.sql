-- Every file's header fields with their unique snake_case names.
-- uses: split_lines
WITH RECURSIVE words AS (
    SELECT
        *,
        coalesce(lower(array_to_string(regexp_extract_all(
            regexp_replace(
                regexp_replace(raw_name, '([a-z])([A-Z])', '\1 \2', 'g'),
                '([A-Z])([A-Z][a-z])', '\1 \2', 'g'),
            '[A-Za-z0-9]+'), '_')), '') AS joined
    FROM (
        SELECT file_name, generate_subscripts(fields, 1)::INTEGER AS field_no, unnest(fields)
            AS raw_name
        FROM split_lines
        WHERE is_header
    )
), passes AS (
    SELECT
        0 AS pass, file_name, field_no, raw_name,
        if(regexp_matches(joined, '^[a-z]'), joined, 'x' || joined) AS clean_name
    FROM words
    UNION ALL
    SELECT pass + 1, file_name, field_no, raw_name, clean_name || if(use > 1, '_' || use, '')
    FROM (
        SELECT *, row_number() OVER (PARTITION BY file_name, clean_name ORDER BY field_no) AS use
        FROM passes
    )
    QUALIFY max(use) OVER (PARTITION BY file_name) > 1
)
SELECT * EXCLUDE (pass) FROM passes QUALIFY pass = max(pass) OVER (PARTITION BY file_name)
