-- Each experiment's distinct non-empty normalised codes per patient.
SELECT DISTINCT experiment_id, patient_id, icd10_code_normalized AS icd10_code
FROM extracted_codes
WHERE icd10_code_normalized != ''
