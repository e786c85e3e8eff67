WITH last_calls AS (
    SELECT experiment_id, max(called_at) AS evaluated_at FROM llm_responses GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY evaluated_at DESC, experiment_id) AS recency_rank, experiment_id, experiment_name,
    total_records, total_extracted_codes, total_expected_codes, total_true_positives, total_false_positives,
    total_false_negatives, micro_precision, micro_recall, micro_f1,
    printf('%.1f%%', 100 * micro_precision + 0.001) AS precision_text,
    printf('%.1f%%', 100 * micro_recall + 0.001) AS recall_text,
    printf('%.1f%%', 100 * micro_f1 + 0.001) AS f1_text,
    evaluated_at
FROM experiment_summary JOIN last_calls USING (experiment_id)
QUALIFY recency_rank <= 10
