-- Encounters per person, after patient numbers are merged.
-- uses: resolve_patient_links, decode_codes, transfer_labels
WITH prepared AS (
    SELECT
        coalesce(person_ppn, reported.ppn) AS ppn,
        reported.ppn AS source_ppn,
        arrival_dtg,
        mode_of_separation_chr AS separation,
        facility_identifier_chr AS facility
    FROM cleaned_visits AS reported
    JOIN decode_codes USING (source_row)
    LEFT JOIN resolve_patient_links USING (ppn)
    QUALIFY source_row = min(source_row)
        OVER (PARTITION BY coalesce(person_ppn, reported.ppn), arrival_dtg)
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
)
SELECT
    ppn AS person_ppn,
    enctr,
    min(arrival_dtg) AS enctr_start_date,
    max(arrival_dtg) + INTERVAL 12 HOURS AS enctr_disch_date,
    count(*) AS max_episodes,
    count(DISTINCT source_ppn) AS source_numbers
FROM numbered
GROUP BY ppn, enctr
