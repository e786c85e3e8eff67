SELECT patient_id, experiment_id, batch_group_range, min_date, max_date, clinical_text, batch_group_summary,
    num_codes_extracted, model_used
FROM extraction_results
WHERE patient_id IN ('1001', '1002', '1003')
