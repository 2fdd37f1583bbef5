-- Every valid episode with its encounter's fields, under the as-coded transfer rule.
-- uses: merge_overlap_chains
SELECT
    source_row,
    project_recnum,
    ppn,
    arrival_dtg,
    arrival_dtg + INTERVAL 12 HOURS AS episode_pd_end,
    min(arrival_dtg) OVER encounter AS enctr_start_date,
    max(arrival_dtg) OVER encounter + INTERVAL 12 HOURS AS enctr_disch_date,
    enctr,
    row_number() OVER (encounter ORDER BY arrival_dtg) AS enctr_episode,
    count(*) OVER encounter AS max_episodes,
    concat(ppn, count(*) OVER encounter, enctr) AS enctr_id
FROM valid_episodes
JOIN merge_overlap_chains USING (source_row, ppn)
WINDOW encounter AS (PARTITION BY ppn, enctr)
