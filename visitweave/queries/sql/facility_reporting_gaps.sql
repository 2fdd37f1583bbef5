-- Stretches of a week or more in which a facility reported nothing.
-- uses: decode_codes
WITH reports AS (
    SELECT facility_identifier_chr AS facility, arrival_dtg::DATE AS on_date, count(*) AS records
    FROM parse_arrival
    JOIN decode_codes USING (source_row)
    WHERE facility IS NOT NULL AND on_date IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT
        facility,
        on_date + 1 AS gap_start,
        lead(on_date) OVER (PARTITION BY facility ORDER BY on_date) - 1 AS gap_end,
        (gap_end - gap_start + 1)::INTEGER AS silent_days
    FROM reports
    QUALIFY silent_days >= 7
)
SELECT gaps.*, sum(records)::BIGINT AS records_before
FROM gaps
JOIN reports USING (facility)
WHERE on_date BETWEEN gap_start - 28 AND gap_start - 1
GROUP BY ALL
