-- How triage ratings change after an encounter's first facility.
-- uses: grouped_episodes
SELECT
    first_facility,
    first_triage,
    count(*) AS encounters,
    count(*) FILTER (later_triage < first_triage) AS escalated,
    count(*) FILTER (later_triage = first_triage) AS unchanged,
    count(*) FILTER (later_triage > first_triage) AS eased
FROM (
    SELECT
        min(facility) FILTER (enctr_episode = 1) AS first_facility,
        min(triage) FILTER (enctr_episode = 1) AS first_triage,
        min(triage) FILTER (enctr_episode > 1) AS later_triage
    FROM (
        SELECT *, list_position(['1', '2', '3', '4', '5'], triage_category) AS triage
        FROM grouped_episodes
    )
    GROUP BY ppn, enctr
)
WHERE first_triage IS NOT NULL AND later_triage IS NOT NULL
GROUP BY ALL
