WITH citations AS (
    SELECT *, unnest(json_extract(evidence_json, '$[*]')) AS citation, unnest(range(evidence_count)) AS evidence_index
    FROM extracted_codes WHERE evidence_count > 0
)
SELECT experiment_id, patient_id, batch_group_range, code_index, evidence_index, icd10_code_normalized,
    citation ->> '$.evidence_id' AS evidence_id, citation ->> '$.source_type' AS source_type,
    citation ->> '$.date' AS date_text,
    CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') AND date_text >= '0001'
        THEN TRY_CAST(date_text AS DATE) END AS evidence_date
FROM citations
