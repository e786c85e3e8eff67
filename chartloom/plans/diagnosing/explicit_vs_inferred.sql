SELECT experiment_id,
    if((patient_id, icd10_code) IN (SELECT (patient_id, icd10_code) FROM batch_mentions), 'explicit', 'inferred')
        AS basis,
    count(*) FILTER (outcome = 'tp') AS true_positives, count(*) FILTER (outcome = 'fp') AS false_positives,
    count(*) FILTER (outcome = 'fn') AS false_negatives,
    true_positives / greatest(true_positives + false_positives, 1) AS micro_precision,
    true_positives / greatest(true_positives + false_negatives, 1) AS micro_recall
FROM code_outcomes
GROUP BY experiment_id, basis
