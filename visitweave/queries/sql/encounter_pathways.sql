-- Routes through two or more hospitals, and the mean time to the final one.
-- uses: grouped_episodes
SELECT
    route[1] AS first_facility,
    route[2] AS second_facility,
    route[-1] AS final_facility,
    len(route) AS stops,
    count(*) AS encounters,
    avg(hours) AS mean_hours_to_final
FROM (
    SELECT
        list(facility ORDER BY arrival_dtg) AS route,
        date_diff('second', min(arrival_dtg), max(arrival_dtg)) / 3600 AS hours
    FROM (
        FROM grouped_episodes
        WHERE facility IS NOT NULL
        QUALIFY facility IS DISTINCT FROM lag(facility)
            OVER (PARTITION BY ppn, enctr ORDER BY arrival_dtg)
    )
    GROUP BY ppn, enctr
)
WHERE stops > 1
GROUP BY ALL
