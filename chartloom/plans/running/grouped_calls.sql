-- The grouped experiment's calls for the groups of eight that the charts have now.
SELECT * FROM llm_responses SEMI JOIN chunked_batch_groups USING (patient_id, batch_group_range)
WHERE experiment_id = 'exp_001'
