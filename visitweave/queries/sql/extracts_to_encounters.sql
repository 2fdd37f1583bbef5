-- The accepted lines of all files without duplicates, with their encounter's fields.
-- uses: accepted_records, lookup_entries, transfer_labels
WITH prepared AS (
    SELECT
        *,
        (SELECT code_label FROM lookup_entries WHERE lookup_name = 'Mode of Separation (ED)'
            AND code IS NOT DISTINCT FROM mode_of_separation) AS separation,
        (SELECT code_label FROM lookup_entries WHERE lookup_name = 'Triage Category'
            AND code IS NOT DISTINCT FROM triage_category) AS triage_chr,
        (SELECT code_label FROM lookup_entries WHERE lookup_name = 'Facility'
            AND code IS NOT DISTINCT FROM facility_identifier) AS facility
    FROM accepted_records
    QUALIFY line_id = min(line_id) OVER (PARTITION BY ppn, arrival_dtg)
), flagged AS (
    SELECT
        *,
        count(*) OVER (timeline RANGE BETWEEN CURRENT ROW AND INTERVAL 12 HOURS FOLLOWING) - 1
            AS lag_dist,
        (lag(separation) OVER timeline IN (FROM transfer_labels)
            AND lag(facility) OVER timeline <> facility
            AND lead(arrival_dtg) OVER timeline < arrival_dtg + INTERVAL 24 HOURS) IS TRUE AS linked
    FROM prepared
    WHERE ppn IS NOT NULL AND arrival_dtg IS NOT NULL
    WINDOW timeline AS (PARTITION BY ppn ORDER BY arrival_dtg)
), counted AS (
    SELECT *, count(*) FILTER (lag_dist <> 1 AND NOT linked) OVER (
        PARTITION BY ppn ORDER BY arrival_dtg ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS provisional
    FROM flagged
), numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY ppn ORDER BY merged) AS enctr
    FROM (
        SELECT *, min(provisional) FILTER (lag_dist = 0)
            OVER (PARTITION BY ppn ORDER BY arrival_dtg DESC) AS merged
        FROM counted
    )
), fields AS (
    SELECT
        line_id,
        min(arrival_dtg) OVER encounter AS enctr_start_date,
        max(arrival_dtg) OVER encounter + INTERVAL 12 HOURS AS enctr_disch_date,
        enctr,
        row_number() OVER (encounter ORDER BY arrival_dtg) AS enctr_episode,
        count(*) OVER encounter AS max_episodes,
        concat(ppn, count(*) OVER encounter, enctr) AS enctr_id
    FROM numbered
    WINDOW encounter AS (PARTITION BY ppn, enctr)
)
SELECT
    line_id, file_name, project_recnum, ppn, arrival_dtg, separation AS mode_of_separation_chr,
    triage_chr, facility AS facility_identifier_chr, ed_diagnosis_code_sct,
    fields.* EXCLUDE (line_id)
FROM prepared
LEFT JOIN fields USING (line_id)
