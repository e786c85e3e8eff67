SELECT experiment_id, patient_id, batch_group_range, code_index, evidence_index, icd10_code_normalized, evidence_id,
    CASE
        WHEN evidence_id IS NULL THEN 'no_id'
        WHEN evidence_id NOT IN (SELECT evidence_id FROM clinical_event_lines) THEN 'invented'
        WHEN occurrences IS NULL THEN 'other_patient'
        WHEN event_date IS NOT NULL AND (evidence_date IS NULL OR evidence_date != event_date) THEN 'wrong_date'
        WHEN cited.source_type IS NULL OR lower(cited.source_type) != lower(charted.source_type)
            OR regexp_extract_all(cited.source_type, '[^ -~]') != regexp_extract_all(charted.source_type, '[^ -~]')
            THEN 'wrong_type'
        ELSE 'grounded'
    END AS verdict
FROM evidence_items cited LEFT JOIN clinical_event_lines charted USING (patient_id, evidence_id)
