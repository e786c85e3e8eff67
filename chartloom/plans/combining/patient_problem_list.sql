WITH items AS (
    SELECT experiment_id, patient_id, icd10_code_normalized, count(DISTINCT batch_group_range) AS batch_groups,
        first(justification ORDER BY evidence_count DESC, justification) FILTER (justification IS NOT NULL) AS reason
    FROM extracted_codes WHERE icd10_code_normalized != '' GROUP BY ALL
)
SELECT experiment_id, patient_id, icd10_code_normalized AS icd10_code, description, batch_groups,
    count(DISTINCT evidence_id) AS evidence_ids, min(evidence_date) AS first_evidence_date,
    max(evidence_date) AS last_evidence_date, reason AS justification
FROM items
LEFT JOIN evidence_items USING (experiment_id, patient_id, icd10_code_normalized)
LEFT JOIN code_catalog c ON c.icd10_code = icd10_code_normalized
GROUP BY ALL
