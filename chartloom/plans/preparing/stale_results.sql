WITH progress AS (
    SELECT experiment_id, patient_id, if(count(response_id) = count(*), 'replaced', 'pending') AS state
    FROM planned_requests LEFT JOIN current_calls USING (experiment_id, patient_id, batch_group_range)
    GROUP BY experiment_id, patient_id
), charts AS (
    SELECT member_id AS patient_id, min(batch_number) || '-' || max(batch_number) AS chart_range
    FROM batched_events GROUP BY member_id
)
SELECT experiment_id, patient_id, batch_group_range, response_id, called_at, chart_range,
    coalesce(state, 'no_chart') AS status
FROM current_calls
SEMI JOIN experiments USING (experiment_id)
ANTI JOIN planned_requests USING (experiment_id, patient_id, batch_group_range)
LEFT JOIN progress USING (experiment_id, patient_id)
LEFT JOIN charts USING (patient_id)
