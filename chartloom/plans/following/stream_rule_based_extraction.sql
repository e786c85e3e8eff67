SELECT patient_id, icd10_code, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
    max(max_event_date) AS last_event_date
FROM batch_mentions
GROUP BY ALL
