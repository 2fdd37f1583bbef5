-- How often each mode of separation is followed by a move to another hospital.
-- uses: grouped_episodes
SELECT
    mode_of_separation_chr,
    facility_type_chr,
    count(*) AS episodes,
    count(*) FILTER (went_on) AS moved,
    count(*) FILTER (enctr_episode < max_episodes) AS continued,
    count(*) FILTER (went_on AND enctr_episode = max_episodes) AS moved_not_continued,
    moved / episodes AS move_rate
FROM (SELECT *, hours_to_next < 24 AND facility <> next_facility AS went_on FROM grouped_episodes)
GROUP BY mode_of_separation_chr, facility_type_chr
