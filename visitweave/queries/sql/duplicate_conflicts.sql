-- The visits that were reported more than once, and how their copies differ.
-- uses: classify_separation
SELECT
    ppn,
    arrival_dtg,
    count(*) AS copies,
    min(source_row) AS kept_row,
    count(DISTINCT project_recnum) AS record_numbers,
    count(DISTINCT facility_identifier) AS facility_codes,
    count(DISTINCT mode_of_separation) AS separation_codes,
    count(DISTINCT triage_category) AS triage_codes,
    (min(source_row) FILTER (separation_class = 'transfer') > kept_row) IS TRUE AS transfer_lost
FROM cleaned_visits
JOIN classify_separation USING (source_row)
WHERE ppn IS NOT NULL AND arrival_dtg IS NOT NULL
GROUP BY ppn, arrival_dtg
HAVING copies > 1
