SELECT experiment_id, icd10_code,
    count(*) FILTER (outcome = 'tp') AS true_positives, count(*) FILTER (outcome = 'fp') AS false_positives,
    count(*) FILTER (outcome = 'fn') AS false_negatives,
    true_positives / greatest(true_positives + false_positives, 1) AS precision_score,
    true_positives / greatest(true_positives + false_negatives, 1) AS recall_score,
    2 * true_positives / (2 * true_positives + false_positives + false_negatives) AS f1_score,
    row_number() OVER (PARTITION BY experiment_id ORDER BY false_positives + false_negatives DESC, icd10_code)
        AS error_rank
FROM code_outcomes
GROUP BY experiment_id, icd10_code
