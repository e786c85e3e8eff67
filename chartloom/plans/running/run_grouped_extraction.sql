WITH last_errors AS (
    SELECT patient_id, batch_group_range, first(error_message ORDER BY called_at DESC, response_id DESC) AS last_error
    FROM llm_responses WHERE experiment_id = 'exp_001' GROUP BY ALL
), code_lists AS (
    SELECT response_id, list_sort(list(DISTINCT icd10_code_normalized)) AS codes FROM call_items GROUP BY ALL
)
SELECT patient_id, group_number, batch_group_range, min_date, max_date,
    if(patient_id IS NULL OR batch_group_range IS NULL, 'not_sent', coalesce(reply.status, 'failed')) AS status,
    CASE WHEN reply.status IS NULL THEN last_error END AS error_message,
    batch_group_summary, coalesce(num_codes_extracted, 0) AS num_codes_extracted, coalesce(codes, []) AS codes
FROM chunked_batch_groups
LEFT JOIN (SELECT * FROM current_calls WHERE experiment_id = 'exp_001') reply USING (patient_id, batch_group_range)
LEFT JOIN last_errors USING (patient_id, batch_group_range)
LEFT JOIN code_lists USING (response_id)
