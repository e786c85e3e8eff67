WITH expected AS (
    SELECT DISTINCT experiment_id, patient_id, icd10_code, true AS is_true
    FROM llm_responses JOIN true_codes USING (patient_id)
), given AS (
    SELECT experiment_id, patient_id, icd10_code_normalized AS icd10_code, max(evidence_count) AS evidence_count
    FROM extracted_codes SEMI JOIN true_codes USING (patient_id)
    WHERE icd10_code_normalized != '' GROUP BY 1, 2, 3
)
SELECT experiment_id, patient_id, icd10_code,
    CASE WHEN evidence_count IS NULL THEN 'fn' WHEN is_true THEN 'tp' ELSE 'fp' END AS outcome, evidence_count
FROM given FULL JOIN expected USING (experiment_id, patient_id, icd10_code)
