SELECT experiment_id, patient_id, num_extracted, num_expected, true_positives, false_positives, false_negatives,
    round(precision_score::DECIMAL(5, 4), 2)::DOUBLE AS precision_score,
    round(recall_score::DECIMAL(5, 4), 2)::DOUBLE AS recall_score,
    round(f1_score::DECIMAL(5, 4), 2)::DOUBLE AS f1_score,
    condition_notes
FROM record_metrics
