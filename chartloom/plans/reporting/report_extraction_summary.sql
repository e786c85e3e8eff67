-- Leaves out extracted_at, the time of the run.
SELECT patient_id, batch_group_range, num_codes_extracted, left(batch_group_summary, 150) || '...' AS summary_preview,
    model_used
FROM extraction_results
