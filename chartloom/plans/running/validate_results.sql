WITH results AS (
    SELECT 'default' AS run, patient_id, num_codes_extracted FROM extraction_results
    UNION ALL SELECT 'exp_001', patient_id, num_codes_extracted FROM run_grouped_extraction
), faults AS (
    SELECT run, 'not_null' AS test, 'patient_id' AS tested FROM results WHERE patient_id IS NULL
    UNION ALL SELECT run, 'not_null', 'num_codes_extracted' FROM results WHERE num_codes_extracted IS NULL
    UNION ALL SELECT run, 'unique', 'patient_id' FROM results GROUP BY run, patient_id HAVING count(patient_id) > 1
), tests AS (
    SELECT unnest(['default', 'exp_001']) AS experiment_id, *
    FROM (VALUES ('not_null', 'patient_id'), ('not_null', 'num_codes_extracted'), ('unique', 'patient_id'))
        declared (test_name, column_name)
)
SELECT *, failures = 0 AS passed
FROM (
    SELECT *,
        (SELECT count(*) FROM results WHERE run = experiment_id) AS rows_tested,
        (SELECT count(*) FROM faults WHERE (run, test, tested) = (experiment_id, test_name, column_name)) AS failures
    FROM tests
)
