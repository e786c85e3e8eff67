-- Leaves out evaluated_at, the time of the run.
SELECT experiment_id, experiment_name, count(*) AS total_records,
    sum(num_extracted)::BIGINT AS total_extracted_codes, sum(num_expected)::BIGINT AS total_expected_codes,
    sum(true_positives)::BIGINT AS total_true_positives, sum(false_positives)::BIGINT AS total_false_positives,
    sum(false_negatives)::BIGINT AS total_false_negatives,
    (100000 * total_true_positives // total_extracted_codes + 5) // 10 / 10000 AS micro_precision,
    (100000 * total_true_positives // greatest(total_expected_codes, 1) + 5) // 10 / 10000 AS micro_recall,
    (200000 * total_true_positives // (total_extracted_codes + total_expected_codes) + 5) // 10 / 10000 AS micro_f1,
    (sum((100000 * precision_score)::BIGINT) // count(*) + 5) // 10 / 10000 AS macro_precision,
    (sum((100000 * recall_score)::BIGINT) // count(*) + 5) // 10 / 10000 AS macro_recall,
    (sum((100000 * f1_score)::BIGINT) // count(*) + 5) // 10 / 10000 AS macro_f1,
    min(f1_score) AS min_f1, max(f1_score) AS max_f1, round(stddev_samp(f1_score) + 1e-12, 4) AS stddev_f1
FROM record_metrics
GROUP BY experiment_id, experiment_name
