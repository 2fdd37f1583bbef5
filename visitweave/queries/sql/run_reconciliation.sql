-- The control totals of the main job, each counted on its own.
-- uses: grouped_episodes
UNPIVOT (
    SELECT
        (SELECT count(*) FROM ed_episodes) AS rows_read,
        (SELECT count(*) - count(DISTINCT (ppn, arrival_dtg)) FROM cleaned_visits)
            AS duplicates_dropped,
        count(*) AS rows_saved,
        count(*) FILTER (ppn IS NULL) AS without_patient,
        count(ppn) FILTER (arrival_dtg IS NULL) AS without_arrival,
        (SELECT count(*) FROM grouped_episodes) AS in_encounters,
        (SELECT count(DISTINCT (ppn, enctr)) FROM grouped_episodes) AS encounters,
        (SELECT count(DISTINCT ppn) FROM grouped_episodes) AS patients,
        count(*) FILTER (mode_of_separation_chr IN (FROM transfer_labels)) AS recorded_transfers,
        count(ed_source_of_referral) FILTER (referral_source_chr IS NULL)
            AS unlabelled_referral_source_chr,
        count(mode_of_arrival) FILTER (mode_of_arrival_chr IS NULL)
            AS unlabelled_mode_of_arrival_chr,
        count(mode_of_separation) FILTER (mode_of_separation_chr IS NULL)
            AS unlabelled_mode_of_separation_chr,
        count(triage_category) FILTER (triage_chr IS NULL) AS unlabelled_triage_chr,
        count(facility_identifier) FILTER (facility_identifier_chr IS NULL)
            AS unlabelled_facility_identifier_chr,
        count(area_identifier) FILTER (area_identifier_chr IS NULL)
            AS unlabelled_area_identifier_chr,
        count(facility_type) FILTER (facility_type_chr IS NULL) AS unlabelled_facility_type_chr
    FROM prepare_episodes
) ON COLUMNS(*) INTO NAME measure VALUE amount
