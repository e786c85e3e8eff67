SELECT patient_id, place // 8 AS group_number, count(*) AS batch_count,
    min(batch_number) || '-' || max(batch_number) AS batch_group_range,
    min(min_event_date) AS min_date, max(max_event_date) AS max_date,
    coalesce(string_agg(clinical_text, E'\n\n---BATCH SEPARATOR---\n\n' ORDER BY place), '') AS clinical_text
FROM ordered_batches
GROUP BY patient_id, group_number
