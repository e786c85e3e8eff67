-- The outcome counts and F1 of each case.
SELECT experiment_id, patient_id, count(*) FILTER (outcome = 'tp') AS tp, count(*) FILTER (outcome = 'fp') AS fp,
    count(*) FILTER (outcome = 'fn') AS fn, 2 * tp / (2 * tp + fp + fn) AS f1
FROM code_outcomes
GROUP BY experiment_id, patient_id
