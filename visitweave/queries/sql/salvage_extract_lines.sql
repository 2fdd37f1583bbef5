-- Every damaged line and header, and the one way of mending it that the sound lines bear out.
-- uses: line_readings
WITH sound AS (
    FROM line_readings WHERE repair IS NULL AND acceptable
), cells AS (
    SELECT
        line_id,
        rank,
        column_no,
        regexp_replace(regexp_replace(value, '[0-9]+', '9', 'g'), '[A-Za-z]+', 'a', 'g') AS shape
    FROM (
        SELECT line_id, rank, generate_subscripts(record, 1) AS column_no, unnest(record) AS value
        FROM line_readings
        WHERE acceptable
    )
    WHERE value IS NOT NULL
), usual AS (
    SELECT column_no, shape
    FROM cells
    SEMI JOIN sound USING (line_id, rank)
    GROUP BY column_no, shape
    QUALIFY 1000 * count(*) >= sum(count(*)) OVER (PARTITION BY column_no)
), proposals AS (
    SELECT *, repair IN ('separator', 'record_number') OR doubts IS NULL AS confirmed
    FROM line_readings
    LEFT JOIN (
        SELECT line_id, rank, count(*) AS doubts
        FROM cells
        ANTI JOIN usual USING (column_no, shape)
        GROUP BY ALL
    ) USING (line_id, rank)
    WHERE acceptable
), choices AS (
    SELECT
        line_id,
        CASE count(DISTINCT record) FILTER (confirmed)
            WHEN 0 THEN 'unconfirmed' WHEN 1 THEN 'mended' ELSE 'ambiguous'
        END AS outcome,
        arg_min(repair, rank) FILTER (confirmed) AS repair,
        arg_min(fields, rank) FILTER (confirmed) AS fields
    FROM proposals
    GROUP BY line_id
), entries AS (
    SELECT
        line_id,
        if(delivered.fits, 'bad_number', 'malformed') AS fault,
        coalesce(
            outcome,
            if(regexp_full_match(record[2], '(?i)\W*ppn\W*'), 'repeated_header', 'no_repair')
        ) AS outcome,
        choices.repair,
        choices.fields
    FROM (FROM line_readings WHERE repair IS NULL AND NOT acceptable) AS delivered
    LEFT JOIN choices USING (line_id)
    UNION ALL
    SELECT line_id, 'bad_header', if(rank > 0, 'mended', 'no_repair'), repair, usable_headers.fields
    FROM split_lines
    LEFT JOIN usable_headers USING (file_name)
    WHERE is_header AND rank IS DISTINCT FROM 0
)
SELECT
    line_id,
    file_name,
    line_text,
    fault,
    outcome,
    if(outcome = 'mended', repair, NULL) AS repair,
    if(outcome = 'mended', array_to_string([
        if(regexp_matches(field, '[",]'), '"' || replace(field, '"', '""') || '"', field)
        FOR field IN entries.fields
    ], ','), NULL) AS mended_text
FROM entries
JOIN extract_lines USING (line_id)
