-- Each patient's distinct, normalised, non-empty expected codes.
WITH pieces AS (
    SELECT member_id, unnest(string_split(expected_icd10_codes, ',')) AS piece FROM ground_truth
)
SELECT DISTINCT member_id AS patient_id, upper(regexp_replace(piece, '[^A-Za-z0-9.]', '', 'g')) AS icd10_code
FROM pieces
WHERE member_id IS NOT NULL AND icd10_code != ''
