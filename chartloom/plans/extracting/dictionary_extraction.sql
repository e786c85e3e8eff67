WITH texts AS MATERIALIZED (
    SELECT member_id, batch_number,
        lower(regexp_replace(' ' || b.batched_events || ' ', '[^A-Za-z0-9]+', ' ', 'g')) AS text
    FROM batched_events b WHERE member_id IS NOT NULL
), phrases AS MATERIALIZED (
    SELECT icd10_code, lower(regexp_replace(' ' || description || ' ', '[^A-Za-z0-9]+', ' ', 'g')) AS phrase
    FROM code_catalog WHERE billable AND phrase != ' '
)
SELECT member_id AS patient_id, icd10_code, count(*) AS matching_rows, min(batch_number) AS first_batch
FROM texts JOIN phrases ON contains(text, phrase)
GROUP BY ALL
