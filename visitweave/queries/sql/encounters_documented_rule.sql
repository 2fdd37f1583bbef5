-- Encounters in which a transfer joins the visit that follows it.
-- uses: valid_episodes
SELECT
    source_row,
    ppn,
    arrival_dtg,
    min(arrival_dtg) OVER encounter AS enctr_start_date,
    max(arrival_dtg) OVER encounter + INTERVAL 12 HOURS AS enctr_disch_date,
    enctr,
    row_number() OVER (encounter ORDER BY arrival_dtg) AS enctr_episode,
    count(*) OVER encounter AS max_episodes
FROM (
    SELECT *, count(*) FILTER (joins IS NOT TRUE)
        OVER (PARTITION BY ppn ORDER BY arrival_dtg) AS enctr
    FROM (
        SELECT *, hours_since_previous <= 12
            OR (hours_since_previous < 24 AND after_transfer AND previous_facility <> facility)
                AS joins
        FROM valid_episodes
    )
)
WINDOW encounter AS (PARTITION BY ppn, enctr)
