-- The distinct enrolments that have a patient and an index date.
SELECT DISTINCT * FROM study_cohort WHERE ppn IS NOT NULL AND index_date IS NOT NULL
