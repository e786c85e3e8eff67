WITH pieces AS (
    SELECT patient_id, unnest(expected_codes_array) AS expected_code, expected_codes_array AS listed
    FROM stage_ground_truth WHERE patient_id IS NOT NULL
)
SELECT patient_id, expected_code,
    CASE
        WHEN expected_code = '' THEN 'empty'
        WHEN NOT regexp_full_match(expected_code, '[A-Z0-9.]+') THEN 'not_normalized'
        WHEN expected_code NOT IN (SELECT icd10_code FROM code_catalog) THEN 'unknown'
        WHEN max(len([piece FOR piece IN listed IF piece = expected_code])) > 1 THEN 'repeated'
    END AS problem,
    count(*) AS occurrences
FROM pieces
GROUP BY patient_id, expected_code
HAVING problem IS NOT NULL
