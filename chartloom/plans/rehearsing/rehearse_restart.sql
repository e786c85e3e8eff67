-- Leaves out attempt, which depends on where the run was stopped.
SELECT patient_id, group_number, batch_group_range, status, num_codes_extracted, codes FROM run_grouped_extraction
