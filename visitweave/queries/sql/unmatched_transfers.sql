-- Recorded transfers that don't arrive at another facility within a day.
-- uses: valid_episodes
SELECT
    source_row,
    ppn,
    arrival_dtg,
    facility,
    CASE
        WHEN next_row IS NULL THEN 'no_later_visit'
        WHEN hours_to_next >= 24 THEN 'too_late'
        WHEN facility IS NULL OR next_facility IS NULL THEN 'unknown_facility'
        WHEN facility = next_facility THEN 'same_facility'
    END AS reason,
    next_row,
    next_facility,
    hours_to_next AS gap_hours
FROM valid_episodes
WHERE is_transfer AND reason IS NOT NULL
