-- Encounter counts under twelve combinations of limits and transfer rule.
-- uses: valid_episodes
WITH settings AS (
    FROM (VALUES (6), (12), (24)) AS e (episode_hours),
        (VALUES (24), (48)) AS t (transfer_hours),
        (VALUES ('as_coded'), ('documented')) AS r (transfer_rule)
), flagged AS (
    SELECT
        settings AS setting,
        ppn,
        arrival_dtg,
        coalesce(after_transfer AND previous_facility <> facility, false) AS transferred_in,
        count(*) OVER (
            PARTITION BY settings, ppn ORDER BY epoch(arrival_dtg)
            RANGE BETWEEN CURRENT ROW AND episode_hours * 3600 FOLLOWING) - 1 AS lag_dist,
        (transferred_in AND hours_to_next < transfer_hours) IS TRUE AS transfer_link,
        (hours_since_previous <= episode_hours
            OR (transferred_in AND hours_since_previous < transfer_hours)) IS TRUE AS joins
    FROM settings, valid_episodes
), counted AS (
    SELECT
        *,
        count(*) FILTER (NOT joins) OVER timeline AS documented,
        count(*) FILTER (lag_dist <> 1 AND NOT transfer_link)
            OVER (timeline ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS provisional
    FROM flagged
    WINDOW timeline AS (PARTITION BY setting, ppn ORDER BY arrival_dtg)
), sizes AS (
    SELECT setting, count(*) AS size
    FROM counted
    ASOF JOIN (SELECT setting, ppn, arrival_dtg AS root_arrival, provisional AS merged
               FROM counted WHERE lag_dist = 0) AS roots (root_setting, root_ppn)
        ON setting = root_setting AND ppn = root_ppn AND arrival_dtg <= root_arrival
    GROUP BY setting, ppn, if(setting.transfer_rule = 'as_coded', merged, documented)
)
SELECT
    settings.*,
    coalesce(sum(size), 0)::BIGINT AS episodes,
    count(size) AS encounters,
    count(*) FILTER (size > 1) AS multi_episode,
    coalesce(max(size), 0) AS largest_encounter
FROM settings
LEFT JOIN sizes ON setting = settings
GROUP BY ALL
