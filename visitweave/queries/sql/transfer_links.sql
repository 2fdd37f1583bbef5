-- The as-coded transfer test and its three conditions.
-- uses: valid_episodes
SELECT
    source_row,
    ppn,
    after_transfer,
    coalesce(previous_facility <> facility, false) AS facility_changed,
    coalesce(hours_to_next < 24, false) AS next_within_24h,
    after_transfer AND facility_changed AND next_within_24h AS transfer_link
FROM valid_episodes
