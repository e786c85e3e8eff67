WITH cases AS (
    SELECT experiment_id, patient_id,
        coalesce(list(DISTINCT left(icd10_code, 3)) FILTER (outcome != 'fn'), []) AS given,
        list(DISTINCT left(icd10_code, 3)) FILTER (outcome != 'fp') AS expected,
        coalesce(list(left(icd10_code, 3)) FILTER (outcome = 'fp'), []) AS wrong
    FROM code_outcomes GROUP BY ALL
)
SELECT experiment_id, sum(len(list_intersect(given, expected)))::BIGINT AS true_positives,
    sum(len(given))::BIGINT - true_positives AS false_positives,
    sum(len(expected))::BIGINT - true_positives AS false_negatives,
    true_positives / greatest(true_positives + false_positives, 1) AS micro_precision,
    true_positives / greatest(true_positives + false_negatives, 1) AS micro_recall,
    2 * true_positives / (2 * true_positives + false_positives + false_negatives) AS micro_f1,
    sum(len([category FOR category IN wrong IF list_contains(expected, category)]))::BIGINT AS near_misses
FROM cases
GROUP BY experiment_id
