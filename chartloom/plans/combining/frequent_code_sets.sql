WITH held AS MATERIALIZED (
    SELECT patient_id, icd10_code AS code, count(DISTINCT patient_id) OVER () AS n,
        count(*) OVER (PARTITION BY icd10_code) / n AS share
    FROM case_codes WHERE experiment_id = 'default'
), pairs AS MATERIALIZED (
    SELECT patient_id, n, [s.code, h.code] AS codes, s.share * h.share AS chance
    FROM held s JOIN held h USING (patient_id, n) WHERE h.code > s.code
    QUALIFY count(*) OVER (PARTITION BY s.code, h.code) >= greatest(3, n / 1000)
), triples AS MATERIALIZED (
    SELECT patient_id, n, s.codes || [code] AS codes, s.chance * share AS chance
    FROM pairs s JOIN held USING (patient_id, n) WHERE code > s.codes[-1]
    QUALIFY count(*) OVER (PARTITION BY s.codes, code) >= greatest(3, n / 1000)
), quadruples AS (
    SELECT patient_id, n, s.codes || [code] AS codes, s.chance * share AS chance
    FROM triples s JOIN held USING (patient_id, n) WHERE code > s.codes[-1]
    QUALIFY count(*) OVER (PARTITION BY s.codes, code) >= greatest(3, n / 1000)
)
SELECT array_to_string(codes, ',') AS code_set, len(codes) AS set_size, count(*) AS patients,
    count(*) / any_value(n) / any_value(chance) AS lift
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples)
GROUP BY codes
