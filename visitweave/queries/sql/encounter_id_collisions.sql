-- Different encounters that get the same id.
-- uses: build_encounters
SELECT
    ppn,
    enctr,
    max_episodes,
    enctr_id,
    count(*) OVER (PARTITION BY enctr_id) AS sharers,
    concat_ws('_', ppn, max_episodes, enctr) AS enctr_key
FROM build_encounters
WHERE enctr_episode = 1
QUALIFY sharers > 1
