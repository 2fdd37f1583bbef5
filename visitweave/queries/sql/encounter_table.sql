-- One row per encounter.
-- uses: grouped_episodes
SELECT
    ppn,
    enctr,
    concat_ws('_', ppn, max_episodes, enctr) AS enctr_key,
    year(enctr_start_date)::INTEGER AS start_year,
    enctr_start_date,
    enctr_disch_date,
    date_diff('second', enctr_start_date, enctr_disch_date) / 3600 AS span_hours,
    max_episodes,
    count(DISTINCT facility) AS facilities,
    max(facility) FILTER (enctr_episode = 1) AS first_facility,
    max(triage_chr) FILTER (enctr_episode = 1) AS first_triage,
    max(facility) FILTER (enctr_episode = max_episodes) AS last_facility,
    max(mode_of_separation_chr) FILTER (enctr_episode = max_episodes) AS last_separation
FROM grouped_episodes
GROUP BY ppn, enctr, enctr_start_date, enctr_disch_date, max_episodes
