WITH members AS (
    SELECT DISTINCT member_id FROM ground_truth WHERE member_id IS NOT NULL
), staged AS (
    SELECT experiment_id,
        CASE
            WHEN (experiment_id, member_id) IN (SELECT (experiment_id, patient_id) FROM extracted_codes)
                THEN 'evaluated'
            WHEN (experiment_id, member_id, 'parsed') IN (SELECT (experiment_id, patient_id, status) FROM current_calls)
                THEN 'no_codes'
            WHEN (experiment_id, member_id) IN (SELECT (experiment_id, patient_id) FROM current_calls) THEN 'unparsable'
            WHEN (experiment_id, member_id) IN (SELECT (experiment_id, patient_id) FROM llm_responses) THEN 'failed'
            WHEN member_id IN (SELECT member_id FROM batched_events) THEN 'not_called'
            ELSE 'no_batches'
        END AS stage
    FROM experiments, members
)
SELECT experiment_id, stage, count(*) AS patients, count(*) / (SELECT count(*) FROM members) AS share
FROM staged
GROUP BY experiment_id, stage
