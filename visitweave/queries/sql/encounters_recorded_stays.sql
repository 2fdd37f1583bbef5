-- Encounters from recorded departures, allowing 24 hours between stays.
-- uses: valid_episodes
WITH stays AS (
    SELECT
        source_row,
        valid_episodes.ppn,
        arrival_dtg,
        if(moment >= arrival_dtg, moment, arrival_dtg + INTERVAL 12 HOURS) AS episode_pd_end,
        (moment >= arrival_dtg) IS NOT TRUE AS end_assumed
    FROM valid_episodes
    JOIN ed_episodes AS raw USING (source_row)
    LEFT JOIN day_first_times ON date_text = raw.departure_date AND time_text = raw.departure_time
), reached AS (
    SELECT *, max(episode_pd_end) OVER (
        PARTITION BY ppn ORDER BY arrival_dtg ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) + INTERVAL 24 HOURS >= arrival_dtg AS joins
    FROM stays
), numbered AS (
    SELECT *, count(*) FILTER (joins IS NOT TRUE)
        OVER (PARTITION BY ppn ORDER BY arrival_dtg) AS enctr
    FROM reached
)
SELECT
    * EXCLUDE (joins, enctr),
    min(arrival_dtg) OVER encounter AS enctr_start_date,
    max(episode_pd_end) OVER encounter AS enctr_disch_date,
    enctr,
    row_number() OVER (encounter ORDER BY arrival_dtg) AS enctr_episode,
    count(*) OVER encounter AS max_episodes
FROM numbered
WINDOW encounter AS (PARTITION BY ppn, enctr)
