WITH tried AS (
    SELECT *, unnest(range(6)) AS min_evidence FROM code_outcomes
)
SELECT experiment_id, min_evidence,
    count(*) FILTER (outcome = 'tp' AND evidence_count >= min_evidence) AS true_positives,
    count(*) FILTER (outcome = 'fp' AND evidence_count >= min_evidence) AS false_positives,
    count(*) FILTER (outcome != 'fp') - true_positives AS false_negatives,
    true_positives / greatest(true_positives + false_positives, 1) AS micro_precision,
    true_positives / greatest(true_positives + false_negatives, 1) AS micro_recall,
    2 * true_positives / (2 * true_positives + false_positives + false_negatives) AS micro_f1,
    row_number() OVER (PARTITION BY experiment_id ORDER BY micro_f1 DESC, min_evidence) = 1 AS is_best
FROM tried
GROUP BY experiment_id, min_evidence
