-- Leaves out run_timestamp, the time of the run.
SELECT experiment_id, experiment_name, model_name,
    (SELECT count(*) FROM batched_events) AS num_patients_processed,
    (SELECT count(DISTINCT member_id) FROM batched_events) AS num_distinct_patients
FROM experiments
WHERE experiment_id = 'default'
