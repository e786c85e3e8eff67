SELECT experiment_id, patient_id, extracted_codes_array, expected_codes_array, true_positives, false_positives,
    false_negatives
FROM code_matches
