-- The separation labels after which identified patients turn up at another facility.
-- uses: valid_episodes
SELECT
    mode_of_separation_chr,
    episodes,
    moved,
    (rate + z * z / (2 * episodes) - reach) / (1 + z * z / episodes) AS rate_low,
    (rate + z * z / (2 * episodes) + reach) / (1 + z * z / episodes) AS rate_high,
    configured,
    rate_low >= 0.25 OR configured AND rate_high >= 0.25 AS suggested
FROM (
    SELECT
        mode_of_separation_chr,
        bool_or(is_transfer) AS configured,
        count(*) AS episodes,
        count(*) FILTER (hours_to_next < 24 AND facility <> next_facility) AS moved,
        moved / episodes AS rate,
        1.96::DOUBLE AS z,
        z * sqrt(rate * (1 - rate) / episodes + z * z / (4 * episodes * episodes)) AS reach
    FROM valid_episodes
    WHERE ppn <> 9999999999 AND mode_of_separation_chr IS NOT NULL
    GROUP BY mode_of_separation_chr
)
