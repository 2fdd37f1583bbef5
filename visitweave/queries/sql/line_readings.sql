-- Every way of reading each line under a usable header, with its values besides the free text.
-- uses: usable_headers
WITH splits AS (
    SELECT line_splits.*, width, note, places, last_needed, len(line_splits.fields) AS size
    FROM line_splits
    JOIN usable_headers USING (file_name)
    SEMI JOIN (FROM extract_lines WHERE trim(line_text, E' \t') <> '') USING (line_id)
    WHERE NOT is_header
), delivered AS (
    FROM splits WHERE rank = 0
), readings AS (
    SELECT line_id, width, places, rank, repair, fields FROM splits
    UNION ALL
    SELECT line_id, width, places, 5, 'record_number',
        [if(n = places[1], '', fields[n]) FOR n IN range(1, size + 1)]
    FROM delivered
    WHERE size = width
    UNION ALL
    SELECT line_id, width, places, 6, 'unquoted_note', [
        CASE
            WHEN n < note THEN fields[n]
            WHEN n = note THEN array_to_string(fields[n:n + size - width], ',')
            ELSE fields[n + size - width]
        END
        FOR n IN range(1, width + 1)
    ]
    FROM delivered
    WHERE size > width AND note IS NOT NULL
    UNION ALL
    SELECT line_id, width, places, 7, 'surplus_fields', fields[:width]
    FROM delivered
    WHERE size > width
    UNION ALL
    SELECT line_id, width, places, 8, 'cut_short',
        [if(n < size, fields[n], '') FOR n IN range(1, width + 1)]
    FROM delivered
    WHERE size < width AND size > last_needed
)
SELECT
    *,
    fits AND coalesce(regexp_full_match(record[1], '[0-9]{1,18}'), true)
        AND coalesce(regexp_full_match(record[2], '[0-9]{1,18}'), true) AS acceptable
FROM (
    SELECT
        line_id,
        rank,
        repair,
        fields,
        coalesce(len(fields) = width, false) AS fits,
        [nullif(nullif(trim(fields[place], E' \t'), ''), 'NA') FOR place IN places] AS record
    FROM readings
)
