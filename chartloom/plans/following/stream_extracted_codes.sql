SELECT experiment_id, patient_id, batch_group_range, code_index, response_id, icd10_code, icd10_code_normalized,
    evidence_count
FROM current_calls JOIN call_items USING (response_id)
