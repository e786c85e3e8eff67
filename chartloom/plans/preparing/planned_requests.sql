-- Every experiment's distinct patients and ranges, as the charts stand now.
SELECT DISTINCT experiment_id, patient_id, batch_group_range FROM planned_groups
