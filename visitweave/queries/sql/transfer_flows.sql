-- Patient moves between each pair of facilities.
-- uses: valid_episodes
SELECT
    facility AS from_facility,
    next_facility AS to_facility,
    count(*) AS moves,
    count(DISTINCT ppn) AS patients,
    count(*) FILTER (is_transfer) AS recorded_transfers,
    median(hours_to_next) AS median_hours
FROM valid_episodes
WHERE hours_to_next < 24 AND facility <> next_facility
GROUP BY ALL
