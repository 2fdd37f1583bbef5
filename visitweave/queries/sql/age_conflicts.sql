-- Patient numbers whose recorded ages can't belong to one person.
-- uses: cleaned_visits
SELECT
    ppn,
    count(*) AS records,
    min(year(arrival_dtg) - age_recode)::INTEGER AS earliest_birth_year,
    max(year(arrival_dtg) - age_recode)::INTEGER AS latest_birth_year
FROM cleaned_visits
WHERE ppn IS NOT NULL AND arrival_dtg IS NOT NULL AND age_recode BETWEEN 0 AND 119
GROUP BY ppn
HAVING latest_birth_year - earliest_birth_year > 1
