SELECT experiment_id, count(*) AS cases, count(*) FILTER (tp + fp = 0) AS empty_cases,
    sum(tp)::BIGINT AS true_positives, sum(fp)::BIGINT AS false_positives, sum(fn)::BIGINT AS false_negatives,
    true_positives / greatest(true_positives + false_positives, 1) AS micro_precision,
    true_positives / greatest(true_positives + false_negatives, 1) AS micro_recall,
    2 * true_positives / (2 * true_positives + false_positives + false_negatives) AS micro_f1,
    avg(f1) AS macro_f1, micro_precision > 0.8 AND micro_recall > 0.8 AND micro_f1 > 0.8 AS meets_target
FROM case_counts
GROUP BY experiment_id
