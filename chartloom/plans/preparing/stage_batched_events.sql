SELECT member_id AS patient_id, batch_number, b.batched_events AS clinical_text, min_event_date, max_event_date,
    length(clinical_text) AS text_length, text_length / 4 AS estimated_tokens
FROM batched_events b
