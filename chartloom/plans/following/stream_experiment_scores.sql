SELECT experiment_id, total_records, total_true_positives, total_false_positives, total_false_negatives,
    micro_precision, micro_recall, micro_f1
FROM experiment_summary
