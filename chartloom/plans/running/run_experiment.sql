-- Reads whole_chart_calls in place of llm_responses. Leaves out evaluated_at, the time of the run.
SELECT * FROM experiment_summary
