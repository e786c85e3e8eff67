WITH absent AS (
    SELECT icd10_code_normalized AS code, count(*) AS occurrences FROM extracted_codes
    WHERE code != '' AND code NOT IN (SELECT icd10_code FROM code_catalog) GROUP BY ALL
), nearest AS (
    SELECT code, icd10_code, levenshtein(code, icd10_code) AS distance
    FROM absent JOIN code_catalog ON billable AND levenshtein(code, icd10_code) <= 2
    QUALIFY distance = min(distance) OVER (PARTITION BY code)
)
SELECT code AS icd10_code_normalized, occurrences,
    coalesce(min(icd10_code) FILTER (replace(icd10_code, '.', '') = replace(code, '.', '')), min(icd10_code))
        AS suggested_code,
    min(distance) AS edit_distance, count(icd10_code) AS candidates
FROM absent LEFT JOIN nearest USING (code)
GROUP BY code, occurrences
