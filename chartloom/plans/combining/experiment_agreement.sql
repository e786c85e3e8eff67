WITH code_sets AS (
    SELECT experiment_id, patient_id, list(icd10_code ORDER BY icd10_code) AS codes FROM case_codes GROUP BY ALL
)
SELECT a.experiment_id AS experiment_a, b.experiment_id AS experiment_b, count(*) AS patients,
    count(*) FILTER (a.codes = b.codes) AS identical_sets,
    sum(len(list_intersect(a.codes, b.codes)))::BIGINT AS shared_codes,
    sum(list_unique(a.codes || b.codes))::BIGINT AS all_codes,
    avg(len(list_intersect(a.codes, b.codes)) / list_unique(a.codes || b.codes)) AS mean_jaccard
FROM code_sets a JOIN code_sets b ON a.patient_id = b.patient_id AND a.experiment_id < b.experiment_id
GROUP BY ALL
