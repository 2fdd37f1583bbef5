-- Encounter numbers handed from each anchor to the visits that point to it, until none is left.
-- uses: provisional_encounters
WITH RECURSIVE rooted AS (
    SELECT source_row, source_row AS root_row, provisional_enctr AS merged_enctr
    FROM provisional_encounters
    WHERE lag_dist = 0
    UNION ALL
    SELECT follower.source_row, root_row, merged_enctr
    FROM rooted
    JOIN overlap_ranges AS follower ON follower.anchor_row = rooted.source_row
    WHERE follower.lag_dist > 0
)
SELECT
    source_row,
    ppn,
    provisional_enctr,
    root_row,
    merged_enctr,
    merged_enctr <> provisional_enctr AS relabelled,
    dense_rank() OVER (PARTITION BY ppn ORDER BY merged_enctr) AS enctr
FROM provisional_encounters
JOIN rooted USING (source_row)
