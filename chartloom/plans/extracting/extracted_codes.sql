SELECT experiment_id, experiment_name, patient_id, batch_group_range, code_index, icd10_code, icd10_code_normalized,
    justification, evidence_json, evidence_count, batch_group_summary, model_name AS model_used,
    called_at AS extracted_at
FROM current_calls
JOIN call_items USING (response_id)
LEFT JOIN experiments USING (experiment_id)
