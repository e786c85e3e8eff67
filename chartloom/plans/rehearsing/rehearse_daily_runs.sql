WITH loads AS (
    SELECT member_id,
        bool_or(loaded_at < '2025-04-01 06:00:00') AS early, bool_or(loaded_at >= '2025-04-01 06:00:00') AS late
    FROM batched_events GROUP BY ALL
)
SELECT patient_id, batch_group_range, min_date, max_date, length(clinical_text) AS text_length, batch_group_summary,
    num_codes_extracted, model_used, if(late, if(early, 'updated', 'inserted'), 'kept') AS last_action
FROM extraction_results JOIN loads ON patient_id IS NOT DISTINCT FROM member_id
