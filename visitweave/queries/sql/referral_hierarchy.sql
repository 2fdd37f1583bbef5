-- Which larger hospital each facility feeds, and each hospital's catchment.
-- uses: transfer_flows
WITH RECURSIVE sizes AS (
    SELECT facility, count(*) AS episodes
    FROM valid_episodes WHERE facility IS NOT NULL GROUP BY ALL
), parents AS (
    SELECT own.*, (
        SELECT first(to_facility ORDER BY patients DESC, to_facility)
        FROM transfer_flows
        JOIN sizes AS target ON target.facility = to_facility
        WHERE from_facility = own.facility AND target.episodes > own.episodes
    ) AS parent_facility
    FROM sizes AS own
), paths AS (
    SELECT facility AS descendant, episodes, facility AS ancestor, 0 AS steps FROM sizes
    UNION ALL
    SELECT descendant, paths.episodes, parent_facility, steps + 1
    FROM paths
    JOIN parents ON facility = ancestor
    WHERE parent_facility IS NOT NULL
)
SELECT
    *,
    (SELECT arg_max(ancestor, steps) FROM paths WHERE descendant = facility) AS root_facility,
    (SELECT max(steps) FROM paths WHERE descendant = facility) AS tier,
    (SELECT count(*) FROM paths WHERE ancestor = facility) AS catchment_facilities,
    (SELECT sum(paths.episodes) FROM paths WHERE ancestor = facility)::BIGINT AS catchment_episodes
FROM parents
