-- Kaplan-Meier curves of the days until a patient is back.
-- uses: grouped_episodes
WITH outcomes AS (
    SELECT
        separation_class,
        enctr_disch_date,
        least(lead(enctr_start_date) OVER (PARTITION BY ppn ORDER BY enctr), TIMESTAMP '2025-01-01')
            AS watched_until
    FROM grouped_episodes
    WHERE enctr_episode = max_episodes
), days AS (
    SELECT
        separation_class,
        (date_diff('second', enctr_disch_date, watched_until) // 86400)::INTEGER AS day_no,
        sum(count(*)) OVER (PARTITION BY separation_class ORDER BY day_no DESC)::BIGINT AS at_risk,
        count(*) FILTER (watched_until < TIMESTAMP '2025-01-01') AS returned,
        count(*) - returned AS censored
    FROM outcomes
    WHERE enctr_disch_date < TIMESTAMP '2025-01-01'
    GROUP BY separation_class, day_no
)
SELECT
    *,
    product(1 - returned / at_risk) OVER (PARTITION BY separation_class ORDER BY day_no) AS survival
FROM days
