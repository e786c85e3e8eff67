SELECT response_id, experiment_id, patient_id, batch_group_range, status, llm_response, icd10_codes_json,
    batch_group_summary, num_codes_extracted
FROM parsed_calls
