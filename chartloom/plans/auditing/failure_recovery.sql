WITH calls AS (
    SELECT *,
        max(called_at) FILTER (raw_response IS NOT NULL)
            OVER (PARTITION BY experiment_id, patient_id, batch_group_range) AS answered_at
    FROM llm_responses
)
SELECT experiment_id, error_message, count(DISTINCT response_id) AS failed_calls,
    count(DISTINCT (patient_id, batch_group_range)) AS requests,
    requests - count(DISTINCT (patient_id, batch_group_range)) FILTER (answered_at IS NULL OR answered_at < called_at)
        AS recovered_requests
FROM calls
WHERE raw_response IS NULL
GROUP BY experiment_id, error_message
