-- Per start year and size: the encounters and the quantiles of their length.
-- uses: encounter_table
SELECT
    start_year,
    max_episodes,
    count(*) AS encounters,
    count(*) / sum(count(*)) OVER (PARTITION BY start_year) AS year_share,
    quantile_cont(span_hours, 0.5) AS median_hours,
    quantile_cont(span_hours, 0.9) AS p90_hours
FROM encounter_table
GROUP BY start_year, max_episodes
