-- Every visit whose arrival is lost, with the arrival that its departure points to.
-- uses: arrival_clues
SELECT
    source_row,
    ppn,
    CASE WHEN day IS NOT NULL THEN 'time' WHEN clock IS NOT NULL THEN 'date' ELSE 'both' END
        AS lost,
    if(arrival IS NULL, NULL, if(day IS NULL, 'date_from_departure', 'time_from_stay'))
        AS recovered_by,
    make_timestamp(1000000 * arrival) AS arrival_dtg
FROM (
    SELECT *, if(reliable, coalesce(date_from_departure, time_from_stay), NULL) AS arrival
    FROM arrival_clues
    WHERE day IS NULL OR clock IS NULL
)
