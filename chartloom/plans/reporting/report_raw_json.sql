SELECT patient_id, coalesce(icd10_codes_json, '[]') AS icd10_codes_json, batch_group_summary
FROM extraction_results
ORDER BY patient_id NULLS LAST
LIMIT 5
