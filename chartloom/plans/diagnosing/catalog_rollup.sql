WITH RECURSIVE above AS (
    SELECT icd10_code, icd10_code AS entry, parent_code FROM code_catalog
    UNION
    SELECT a.icd10_code, c.icd10_code, c.parent_code FROM above a JOIN code_catalog c ON c.icd10_code = a.parent_code
), widened AS (
    SELECT experiment_id, patient_id, entry, bool_or(outcome != 'fn') AS given, bool_or(outcome != 'fp') AS expected
    FROM code_outcomes JOIN above USING (icd10_code) GROUP BY ALL
)
SELECT experiment_id, entry AS icd10_code, (SELECT count(*) - 1 FROM above a WHERE a.icd10_code = w.entry) AS depth,
    count(*) FILTER (given AND expected) AS true_positives, count(*) FILTER (NOT expected) AS false_positives,
    count(*) FILTER (NOT given) AS false_negatives,
    2 * true_positives / (2 * true_positives + false_positives + false_negatives) AS f1_score
FROM widened w
GROUP BY experiment_id, entry
