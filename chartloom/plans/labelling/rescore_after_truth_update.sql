WITH code_sets AS (
    SELECT DISTINCT experiment_id, patient_id, extracted_codes_array AS codes FROM code_matches
), records AS (
    SELECT *, coalesce(string_split(replace(expected_icd10_codes, ' ', ''), ','), []) AS expected
    FROM code_sets LEFT JOIN merge_truth_uploads ON patient_id = member_id
), totals AS (
    SELECT experiment_id, count(DISTINCT patient_id) FILTER (last_action != 'kept') AS patients_relabelled,
        count(*) AS records, sum(len(list_intersect(codes, expected)))::BIGINT AS hits,
        sum(len(codes) + len(expected)) AS listed
    FROM records GROUP BY ALL
)
SELECT experiment_id, patients_relabelled, total_records AS records_before, records AS records_after,
    total_true_positives AS true_positives_before, hits AS true_positives_after,
    micro_f1 AS micro_f1_before, (200000 * hits // listed + 5) // 10 / 10000 AS micro_f1_after
FROM experiment_summary JOIN totals USING (experiment_id)
