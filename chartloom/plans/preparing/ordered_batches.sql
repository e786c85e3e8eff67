-- Every batch with its place in its patient's chart, from 0.
SELECT *,
    row_number() OVER (
        PARTITION BY patient_id
        ORDER BY batch_number NULLS LAST, clinical_text NULLS LAST, min_event_date NULLS LAST, max_event_date NULLS LAST
    ) - 1 AS place
FROM stage_batched_events
