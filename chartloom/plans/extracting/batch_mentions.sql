-- Every code written out in a batch that has a patient.
WITH tokens AS (
    SELECT member_id AS patient_id, batch_number, loaded_at, max_event_date,
        rtrim(unnest(regexp_extract_all(b.batched_events, '[A-Za-z0-9.]+')), '.') AS icd10_code
    FROM batched_events b WHERE member_id IS NOT NULL
)
SELECT * FROM tokens WHERE regexp_full_match(icd10_code, '[A-Z][0-9]{2}(\.[A-Z0-9]{1,4})?')
