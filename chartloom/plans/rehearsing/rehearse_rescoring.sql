-- Reads history_calls in place of llm_responses.
SELECT experiment_id, experiment_name, if(experiment_id = 'default', 2, 1)::BIGINT AS run_number, total_records,
    total_true_positives, total_false_positives, total_false_negatives, micro_f1, macro_f1
FROM experiment_summary
