-- Each patient's use of emergency care in one row.
-- uses: grouped_episodes
SELECT
    ppn,
    count(*) AS episodes,
    count(DISTINCT enctr) AS encounters,
    max(max_episodes) AS largest_encounter,
    count(*) FILTER (is_transfer) AS transfers,
    min(arrival_dtg) AS first_arrival,
    max(arrival_dtg) AS last_arrival,
    count(DISTINCT facility) AS facilities,
    first(facility ORDER BY visits_there DESC, arrival_dtg DESC) AS usual_facility,
    nullif(max(visits_there), 0) / count(*) AS usual_share
FROM (
    SELECT *, count(facility) OVER (PARTITION BY ppn, facility) AS visits_there
    FROM grouped_episodes
)
GROUP BY ppn
