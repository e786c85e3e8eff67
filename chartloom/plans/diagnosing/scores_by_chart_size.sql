WITH deciles AS (
    SELECT patient_id,
        10 * (row_number() OVER (ORDER BY coalesce(sum(text_length), 0), patient_id) - 1) // count(*) OVER () + 1
            AS decile
    FROM stage_batched_events WHERE patient_id IS NOT NULL GROUP BY patient_id
)
SELECT experiment_id, coalesce(decile, 0) AS size_decile, count(*) AS cases,
    sum(tp)::BIGINT AS true_positives, sum(fp)::BIGINT AS false_positives, sum(fn)::BIGINT AS false_negatives,
    true_positives / greatest(true_positives + false_positives, 1) AS micro_precision,
    true_positives / greatest(true_positives + false_negatives, 1) AS micro_recall,
    2 * true_positives / (2 * true_positives + false_positives + false_negatives) AS micro_f1
FROM case_counts LEFT JOIN deciles USING (patient_id)
GROUP BY experiment_id, size_decile
