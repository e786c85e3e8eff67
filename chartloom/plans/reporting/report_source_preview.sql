SELECT patient_id, batch_number, left(clinical_text, 200) || '...' AS clinical_preview, min_event_date, max_event_date,
    text_length
FROM stage_batched_events
