-- Reads cleaned_truth in place of ground_truth. Leaves out evaluated_at, the time of the run.
SELECT * FROM experiment_summary
