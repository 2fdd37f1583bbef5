-- Each visit's recency rank and the ranks of the visits that it overlaps.
-- uses: valid_episodes
SELECT
    source_row,
    ppn,
    item_no,
    min(item_no) OVER overlapping AS overlaps_with,
    max(item_no) OVER overlapping AS overlaps_to,
    count(*) OVER overlapping AS overlap_count,
    arg_min(source_row, item_no) OVER overlapping AS anchor_row,
    item_no - min(item_no) OVER overlapping AS lag_dist
FROM (
    SELECT *, row_number() OVER (PARTITION BY ppn ORDER BY arrival_dtg DESC) AS item_no
    FROM valid_episodes
)
WINDOW overlapping AS (
    PARTITION BY ppn ORDER BY arrival_dtg
    RANGE BETWEEN INTERVAL 12 HOURS PRECEDING AND INTERVAL 12 HOURS FOLLOWING)
