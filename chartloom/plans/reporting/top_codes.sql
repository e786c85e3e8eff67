SELECT experiment_id, row_number() OVER (PARTITION BY experiment_id ORDER BY count(*) DESC, icd10_code) AS code_rank,
    icd10_code, count(*) AS occurrences
FROM extracted_codes
GROUP BY experiment_id, icd10_code
QUALIFY code_rank <= 10
