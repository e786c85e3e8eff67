WITH replies AS (
    SELECT * FROM llm_responses WHERE raw_response IS NOT NULL
), waiting AS (
    SELECT experiment_id, patient_id, batch_group_range FROM planned_groups
    EXCEPT SELECT experiment_id, patient_id, batch_group_range FROM replies
)
SELECT experiment_id, patient_id, batch_group_range, count(DISTINCT response_id) AS failed_calls,
    (experiment_id, patient_id) IN (SELECT (experiment_id, patient_id) FROM replies) AS patient_has_reply
FROM waiting LEFT JOIN llm_responses USING (experiment_id, patient_id, batch_group_range)
GROUP BY experiment_id, patient_id, batch_group_range
