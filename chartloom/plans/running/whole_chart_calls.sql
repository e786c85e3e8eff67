-- The baseline's calls for each patient's whole chart as it stands now.
SELECT * FROM llm_responses
WHERE experiment_id = 'default' AND batch_group_range = (
    SELECT min(batch_number) || '-' || max(batch_number) FROM batched_events WHERE member_id = patient_id
)
