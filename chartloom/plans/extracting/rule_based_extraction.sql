WITH texts AS (
    SELECT *, regexp_extract_all(clinical_text, '[A-Za-z0-9.]+') AS runs
    FROM chunked_batch_groups WHERE patient_id IS NOT NULL AND batch_group_range IS NOT NULL
), tokens AS (
    SELECT patient_id, group_number, batch_group_range, rtrim(unnest(runs), '.') AS icd10_code,
        generate_subscripts(runs, 1) AS place
    FROM texts
)
SELECT patient_id, group_number, batch_group_range, icd10_code,
    row_number() OVER (PARTITION BY patient_id, group_number ORDER BY min(place)) - 1 AS code_index,
    count(*) AS mentions
FROM tokens
WHERE regexp_full_match(icd10_code, '[A-Z][0-9]{2}(\.[A-Z0-9]{1,4})?')
GROUP BY patient_id, group_number, batch_group_range, icd10_code
