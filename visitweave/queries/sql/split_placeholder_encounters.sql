-- The placeholder's visits, grouped by following every linked pair.
-- uses: cleaned_visits, decode_codes, transfer_labels
WITH RECURSIVE kept AS (
    SELECT *, mode_of_separation_chr IN (FROM transfer_labels) AS is_transfer
    FROM cleaned_visits
    JOIN decode_codes USING (source_row)
    WHERE ppn = 9999999999 AND arrival_dtg IS NOT NULL
    QUALIFY source_row = min(source_row)
        OVER (PARTITION BY arrival_dtg, age_recode, area_identifier_chr, ed_diagnosis_code_updated)
),
pairs AS (
    SELECT a.source_row AS one, b.source_row AS other
    FROM kept AS a
    JOIN kept AS b USING (age_recode, ed_diagnosis_code_updated)
    WHERE age_recode BETWEEN 0 AND 119 AND (
        a.area_identifier_chr = b.area_identifier_chr
            AND date_diff('second', a.arrival_dtg, b.arrival_dtg) BETWEEN 0 AND 12 * 3600
        OR a.is_transfer AND a.facility_identifier_chr <> b.facility_identifier_chr
            AND date_diff('second', a.arrival_dtg, b.arrival_dtg) BETWEEN 1 AND 24 * 3600 - 1
    )
),
reach AS (
    SELECT source_row, source_row AS one FROM kept
    UNION
    SELECT source_row, other
    FROM reach
    JOIN (FROM pairs UNION SELECT other, one FROM pairs) USING (one)
),
grouped AS (
    SELECT
        source_row,
        arrival_dtg,
        min(arrival_dtg) OVER encounter AS enctr_start_date,
        max(arrival_dtg) OVER encounter + INTERVAL 12 HOURS AS enctr_disch_date,
        first(source_row) OVER in_time AS first_row,
        row_number() OVER in_time AS enctr_episode,
        count(*) OVER encounter AS max_episodes
    FROM kept
    JOIN (SELECT source_row, min(one) AS root FROM reach GROUP BY source_row) USING (source_row)
    WINDOW encounter AS (PARTITION BY root),
        in_time AS (PARTITION BY root ORDER BY arrival_dtg, source_row)
)
SELECT
    source_row, arrival_dtg, enctr_start_date, enctr_disch_date,
    dense_rank() OVER (ORDER BY enctr_start_date, first_row) AS enctr,
    enctr_episode, max_episodes
FROM grouped
