-- Reads grouped_calls in place of llm_responses, and merge_truth_uploads in place of ground_truth.
WITH repeated AS (
    SELECT patient_id FROM run_grouped_extraction GROUP BY patient_id HAVING count(patient_id) > 1
), tested AS (
    SELECT 'exp_001' AS experiment_id, count(*) AS stored_groups,
        count(*) FILTER (status IN ('parsed', 'unparsable')) AS answered_groups,
        count(*) - count(patient_id) AS null_patient_ids, count(*) - count(num_codes_extracted) AS null_code_counts,
        (SELECT count(*) FROM repeated) AS repeated_patient_ids
    FROM run_grouped_extraction
)
SELECT tested.*, coalesce(total_records, 0) AS total_records,
    coalesce(total_extracted_codes, 0) AS total_extracted_codes,
    coalesce(total_expected_codes, 0) AS total_expected_codes,
    coalesce(total_true_positives, 0) AS total_true_positives,
    coalesce(total_false_positives, 0) AS total_false_positives,
    coalesce(total_false_negatives, 0) AS total_false_negatives,
    micro_precision, micro_recall, micro_f1, macro_f1
FROM tested LEFT JOIN experiment_summary USING (experiment_id)
