WITH code_sets AS (
    SELECT experiment_id, experiment_name, patient_id,
        list_sort(list(DISTINCT icd10_code_normalized)) AS extracted_codes_array
    FROM extracted_codes GROUP BY ALL
)
SELECT experiment_id, experiment_name, patient_id, extracted_codes_array, expected_codes_array, expected_codes,
    condition_notes, len(extracted_codes_array) AS num_extracted, coalesce(num_expected_codes, 0) AS num_expected,
    len([code FOR code IN extracted_codes_array IF list_contains(expected_codes_array, code)]) AS true_positives,
    num_extracted - true_positives AS false_positives, num_expected - true_positives AS false_negatives
FROM code_sets LEFT JOIN stage_ground_truth USING (patient_id)
