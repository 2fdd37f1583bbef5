-- Every raw visit that isn't a valid episode, with the reason.
-- uses: cleaned_visits
SELECT source_row, raw.ppn, raw.arrival_date, raw.arrival_time, reason, kept_row, dropped
FROM ed_episodes AS raw
JOIN (
    SELECT
        source_row,
        min(source_row) OVER (PARTITION BY ppn, arrival_dtg) AS kept_row,
        kept_row <> source_row AS dropped,
        CASE
            WHEN ppn IS NULL THEN 'no_patient'
            WHEN arrival_date IS NULL OR arrival_time IS NULL THEN 'missing_arrival'
            WHEN arrival_dtg IS NULL THEN 'bad_arrival'
            WHEN dropped THEN 'duplicate'
        END AS reason
    FROM cleaned_visits
) USING (source_row)
WHERE reason IS NOT NULL
