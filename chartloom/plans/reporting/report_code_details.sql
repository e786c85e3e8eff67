SELECT experiment_id, patient_id, batch_group_range, code_index, icd10_code, left(justification, 200) AS justification,
    evidence_count
FROM extracted_codes
