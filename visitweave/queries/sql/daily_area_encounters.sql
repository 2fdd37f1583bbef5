-- New encounters per area and date of 2021 to 2024, zeros included.
-- uses: grouped_episodes
WITH starts AS (
    SELECT area_identifier_chr AS area, arrival_dtg::DATE AS on_date, source_row
    FROM grouped_episodes
    WHERE enctr_episode = 1 AND area IS NOT NULL
)
SELECT area, on_date, count(source_row) AS encounters
FROM (
    SELECT area, unnest(range(DATE '2021-01-01', DATE '2025-01-01', INTERVAL 1 DAY))::DATE
        AS on_date
    FROM (SELECT DISTINCT area FROM starts)
)
LEFT JOIN starts USING (area, on_date)
GROUP BY ALL
