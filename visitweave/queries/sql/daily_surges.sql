-- Each area's daily encounters against the same weekday of the eight weeks before.
-- uses: daily_area_encounters
SELECT
    today.*,
    avg(earlier.encounters) AS baseline,
    today.encounters >= 5 AND today.encounters > baseline + 3 * sqrt(baseline) AS surge
FROM daily_area_encounters AS today
JOIN daily_area_encounters AS earlier USING (area)
WHERE today.on_date >= DATE '2021-02-26'
    AND today.on_date - earlier.on_date IN (7, 14, 21, 28, 35, 42, 49, 56)
GROUP BY today.area, today.on_date, today.encounters
