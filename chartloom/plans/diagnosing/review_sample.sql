SELECT experiment_id, patient_id, icd10_code, outcome,
    row_number() OVER (stratum ORDER BY sha256(experiment_id || '|' || patient_id || '|' || icd10_code)) AS sample_rank,
    count(*) OVER stratum AS stratum_size, stratum_size / least(stratum_size, 25) AS weight
FROM code_outcomes
WHERE outcome IN ('fp', 'fn')
WINDOW stratum AS (PARTITION BY experiment_id, outcome)
QUALIFY sample_rank <= 25
