-- Encounter numbers from direct links alone.
-- uses: overlap_ranges, transfer_links
SELECT
    * EXCLUDE (item_no),
    (1 - enctr_step + sum(enctr_step) OVER (PARTITION BY ppn ORDER BY item_no DESC))::BIGINT
        AS provisional_enctr
FROM (
    SELECT
        source_row,
        ppn,
        item_no,
        lag_dist,
        lag_dist = 1 OR transfer_link AS same_as_next,
        if(same_as_next, 0, 1) AS enctr_step
    FROM overlap_ranges
    JOIN transfer_links USING (source_row, ppn)
)
