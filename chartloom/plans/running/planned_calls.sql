-- The calls for those ranges that each experiment would send now.
SELECT * FROM llm_responses SEMI JOIN planned_requests USING (experiment_id, patient_id, batch_group_range)
