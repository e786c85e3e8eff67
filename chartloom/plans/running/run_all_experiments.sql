-- Reads planned_calls in place of llm_responses. Leaves out evaluated_at, the time of each run.
WITH sent AS (
    SELECT experiment_id, count(*) AS requests, count(response_id) AS answered_requests
    FROM planned_requests LEFT JOIN current_calls USING (experiment_id, patient_id, batch_group_range)
    GROUP BY experiment_id
)
SELECT row_number() OVER (ORDER BY started_at DESC, experiment_id DESC) AS recency_rank, experiment_id,
    experiment_name, requests, answered_requests, total_records, total_extracted_codes, total_expected_codes,
    total_true_positives, total_false_positives, total_false_negatives, micro_precision, micro_recall, micro_f1,
    macro_f1
FROM experiment_summary JOIN sent USING (experiment_id) JOIN experiments USING (experiment_id, experiment_name)
