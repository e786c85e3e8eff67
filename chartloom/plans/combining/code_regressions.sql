WITH shared AS (
    SELECT e.experiment_id, patient_id FROM case_counts e JOIN case_counts b USING (patient_id)
    WHERE b.experiment_id = 'default' AND e.experiment_id != 'default'
), own AS (
    SELECT * FROM shared JOIN case_codes USING (experiment_id, patient_id)
), base AS (
    SELECT s.*, icd10_code FROM shared s JOIN case_codes c USING (patient_id) WHERE c.experiment_id = 'default'
), changes AS (
    SELECT *, 'fixed' AS if_true, 'false_added' AS if_false FROM (FROM own EXCEPT FROM base)
    UNION ALL SELECT *, 'broken', 'false_removed' FROM (FROM base EXCEPT FROM own)
)
SELECT experiment_id, patient_id, icd10_code,
    if((patient_id, icd10_code) IN (SELECT (patient_id, icd10_code) FROM true_codes), if_true, if_false) AS change_kind
FROM changes
