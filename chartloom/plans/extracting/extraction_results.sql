-- Leaves out extracted_at, the time of the run.
WITH charts AS (
    SELECT 'default' AS experiment_id, patient_id, min(batch_number) || '-' || max(batch_number) AS batch_group_range,
        min(min_event_date) AS min_date, max(max_event_date) AS max_date,
        coalesce(string_agg(clinical_text, E'\n\n---BATCH SEPARATOR---\n\n' ORDER BY place), '') AS clinical_text
    FROM ordered_batches GROUP BY patient_id
)
SELECT experiment_id, experiment_name, patient_id, batch_group_range, min_date, max_date, clinical_text, llm_response,
    icd10_codes_json, batch_group_summary, coalesce(num_codes_extracted, 0) AS num_codes_extracted,
    model_name AS model_used
FROM charts
JOIN experiments USING (experiment_id)
LEFT JOIN current_calls USING (experiment_id, patient_id, batch_group_range)
