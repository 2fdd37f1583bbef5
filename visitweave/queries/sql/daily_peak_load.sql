-- The most visits under way at once per facility and date. A peak begins at an arrival or at
-- midnight, so the stays are counted at each of those instants.
-- uses: valid_episodes
WITH stays AS (
    SELECT facility, arrival_dtg, arrival_dtg + INTERVAL 12 HOURS AS leaves, unnest(list_distinct(
        [arrival_dtg::DATE, (arrival_dtg + INTERVAL 12 HOURS)::DATE])) AS on_date
    FROM valid_episodes
    WHERE facility IS NOT NULL
), counts AS (
    SELECT facility, on_date, instant, count(*) AS present, count(*) FILTER (arrival_dtg = instant)
        AS came
    FROM (SELECT DISTINCT facility, on_date, greatest(arrival_dtg, on_date) AS instant FROM stays)
    JOIN stays USING (facility, on_date)
    WHERE instant BETWEEN arrival_dtg AND leaves
    GROUP BY ALL
)
SELECT
    facility,
    on_date,
    sum(came)::BIGINT AS arrivals,
    max(present) AS peak_present,
    first(instant ORDER BY present DESC, instant) AS peak_at
FROM counts
GROUP BY ALL
