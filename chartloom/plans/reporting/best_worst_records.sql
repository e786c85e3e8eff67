SELECT experiment_id, 'best' AS kind, first(patient_id ORDER BY f1_score DESC, patient_id) AS patient_id,
    max(f1_score) AS f1_score
FROM record_metrics GROUP BY experiment_id
UNION ALL
SELECT experiment_id, 'worst', first(patient_id ORDER BY f1_score, patient_id), min(f1_score)
FROM record_metrics GROUP BY experiment_id
