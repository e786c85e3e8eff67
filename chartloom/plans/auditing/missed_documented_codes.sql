SELECT experiment_id, patient_id, batch_group_range, icd10_code, min(batch_number) AS first_batch,
    count(DISTINCT batch_number) AS batches
FROM current_calls
JOIN batch_mentions USING (patient_id)
JOIN code_catalog USING (icd10_code)
WHERE status = 'parsed' AND billable AND loaded_at <= called_at AND batch_number BETWEEN low AND high
    AND (response_id, icd10_code) NOT IN (SELECT (response_id, icd10_code_normalized) FROM call_items)
GROUP BY ALL
