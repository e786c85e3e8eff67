-- The calls behind the history: all of the baseline's, and the other experiments' before May.
SELECT * FROM llm_responses WHERE experiment_id = 'default' OR called_at < '2025-05-01'
