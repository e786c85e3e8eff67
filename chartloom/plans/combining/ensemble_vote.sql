WITH electorates AS (
    SELECT patient_id, count(DISTINCT experiment_id) AS voters FROM case_codes GROUP BY ALL
), labels AS (
    SELECT patient_id, list(icd10_code) AS expected FROM true_codes GROUP BY ALL
)
SELECT patient_id, icd10_code, count(*) AS votes, voters, list_contains(expected, icd10_code) AS is_expected
FROM case_codes JOIN electorates USING (patient_id) LEFT JOIN labels USING (patient_id)
GROUP BY ALL
HAVING votes > voters / 2
