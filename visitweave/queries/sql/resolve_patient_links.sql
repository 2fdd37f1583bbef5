-- The smallest number that each linked number can reach.
WITH RECURSIVE links AS (
    SELECT unnest([ppn_a, ppn_b]) AS one, unnest([ppn_b, ppn_a]) AS other
    FROM patient_links
    WHERE ppn_a IS NOT NULL AND ppn_b IS NOT NULL
), reachable AS (
    SELECT one AS ppn, one AS reached FROM links
    UNION
    SELECT ppn, other FROM reachable JOIN links ON one = reached
)
SELECT ppn, min(reached) AS person_ppn, count(*) AS person_numbers FROM reachable GROUP BY ppn
