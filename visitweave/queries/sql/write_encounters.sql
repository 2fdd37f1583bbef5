-- The published episodes with both ends of their two periods.
-- uses: published_episodes
SELECT
    *,
    if(enctr IS NULL, NULL, arrival_dtg) AS episode_pd_from,
    episode_pd_end AS episode_pd_to,
    enctr_start_date AS enctr_pd_from,
    enctr_disch_date AS enctr_pd_to
FROM published_episodes
