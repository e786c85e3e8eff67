WITH judged AS (
    SELECT e.*,
        CASE
            WHEN NOT regexp_full_match(icd10_code_normalized, '[A-Z][0-9]{2}(\.[A-Z0-9]{1,4})?') THEN 'malformed'
            WHEN c.icd10_code IS NULL THEN 'unknown'
            WHEN NOT billable THEN 'not_billable'
            WHEN retired_on <= extracted_at::DATE THEN 'retired'
        END AS problem
    FROM extracted_codes e LEFT JOIN code_catalog c ON c.icd10_code = icd10_code_normalized
), spelt AS (
    SELECT *, count(*) OVER (PARTITION BY experiment_id, icd10_code) AS alike FROM judged WHERE problem IS NOT NULL
)
SELECT experiment_id, icd10_code_normalized, problem, count(*) AS occurrences, count(DISTINCT patient_id) AS patients,
    first(icd10_code ORDER BY alike DESC, icd10_code) AS top_spelling
FROM spelt
GROUP BY ALL
