WITH marked AS (
    SELECT *, count(raw_response) OVER (PARTITION BY experiment_id, patient_id, batch_group_range) = 0 AS failed
    FROM llm_responses
), totals AS (
    SELECT experiment_id,
        count(DISTINCT (patient_id, batch_group_range)) AS asked,
        count(DISTINCT (patient_id, batch_group_range)) FILTER (failed) AS lost,
        first(error_message ORDER BY called_at, response_id) FILTER (failed) AS first_error
    FROM marked GROUP BY ALL
)
SELECT experiment_id, if(lost > 0, 'aborted', 'published') AS status, coalesce(asked, 0) AS requests,
    coalesce(lost, 0) AS failed_requests, if(lost > 0, 0, requests) AS rows_published, first_error
FROM experiments LEFT JOIN totals USING (experiment_id)
