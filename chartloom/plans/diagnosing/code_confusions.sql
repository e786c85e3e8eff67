WITH missed AS (
    SELECT *, count(*) OVER (PARTITION BY icd10_code) AS missed_cases FROM code_outcomes WHERE outcome = 'fn'
)
SELECT m.icd10_code AS missed_code, g.icd10_code AS given_code, count(*) AS cases,
    count(DISTINCT patient_id) AS patients, missed_cases, cases / missed_cases AS share,
    left(missed_code, 3) = left(given_code, 3) AS same_category
FROM missed m JOIN code_outcomes g USING (experiment_id, patient_id)
WHERE g.outcome = 'fp'
GROUP BY missed_code, given_code, missed_cases
HAVING patients >= 2
