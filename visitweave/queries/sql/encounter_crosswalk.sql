-- Which encounters from before the updates became which after them.
-- uses: build_encounters, refresh_encounters
SELECT
    *,
    old_enctr IS NOT NULL AND count(new_enctr) OVER (PARTITION BY ppn, old_enctr) > 1 AS is_split,
    new_enctr IS NOT NULL AND count(old_enctr) OVER (PARTITION BY ppn, new_enctr) > 1 AS is_merged
FROM (
    SELECT ppn, earlier.enctr AS old_enctr, later.enctr AS new_enctr, count(*) AS episodes
    FROM build_encounters AS earlier
    FULL JOIN refresh_encounters AS later USING (ppn, arrival_dtg)
    GROUP BY ALL
)
