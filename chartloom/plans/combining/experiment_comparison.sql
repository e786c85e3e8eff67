SELECT e.experiment_id, count(*) AS patients,
    count(*) FILTER (e.tp * (b.fp + b.fn) > b.tp * (e.fp + e.fn)) AS wins,
    count(*) FILTER (e.tp * (b.fp + b.fn) < b.tp * (e.fp + e.fn)) AS losses,
    patients - wins - losses AS draws,
    avg(e.f1) AS macro_f1, avg(b.f1) AS baseline_macro_f1, stddev_samp(e.f1 - b.f1) / sqrt(patients) AS standard_error
FROM case_counts e JOIN case_counts b USING (patient_id)
WHERE b.experiment_id = 'default' AND e.experiment_id != 'default'
GROUP BY e.experiment_id
