-- Recorded stays per facility and year.
-- uses: encounters_recorded_stays
SELECT
    facility,
    year(arrival_dtg)::INTEGER AS arrival_year,
    count(*) AS episodes,
    count(stay) AS timed,
    count(*) FILTER (stay <= 4 * 3600) AS within_target,
    count(*) FILTER (stay > 12 * 3600) AS over_assumed,
    quantile_cont(stay // 60, 0.5) AS median_minutes,
    quantile_cont(stay // 60, 0.9) AS p90_minutes
FROM (
    SELECT
        facility,
        arrival_dtg,
        if(end_assumed, NULL, date_diff('second', arrival_dtg, episode_pd_end)) AS stay
    FROM valid_episodes
    JOIN encounters_recorded_stays USING (source_row, arrival_dtg)
)
GROUP BY facility, arrival_year
