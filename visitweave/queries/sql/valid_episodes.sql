-- The prepared episodes with a patient and an arrival, and what lies before and after each.
-- uses: prepare_episodes, classify_separation
SELECT
    prepare_episodes.*,
    separation_class,
    facility_identifier_chr AS facility,
    separation_class = 'transfer' AS is_transfer,
    coalesce(lag(separation_class) OVER timeline = 'transfer', false) AS after_transfer,
    lag(facility_identifier_chr) OVER timeline AS previous_facility,
    lead(facility_identifier_chr) OVER timeline AS next_facility,
    lag(source_row) OVER timeline AS previous_row,
    lead(source_row) OVER timeline AS next_row,
    date_diff('second', lag(arrival_dtg) OVER timeline, arrival_dtg) / 3600 AS hours_since_previous,
    date_diff('second', arrival_dtg, lead(arrival_dtg) OVER timeline) / 3600 AS hours_to_next
FROM prepare_episodes
JOIN classify_separation USING (source_row)
WHERE ppn IS NOT NULL AND arrival_dtg IS NOT NULL
WINDOW timeline AS (PARTITION BY ppn ORDER BY arrival_dtg)
