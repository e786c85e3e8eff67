SELECT icd10_code, icd10_code_normalized, count(*) AS occurrences, count(DISTINCT experiment_id) AS experiments
FROM extracted_codes
WHERE icd10_code != icd10_code_normalized
GROUP BY ALL
