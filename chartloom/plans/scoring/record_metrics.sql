-- Each score is cut to five decimals in integers, and the fifth decides the rounding.
SELECT experiment_id, experiment_name, patient_id, num_extracted, num_expected, true_positives, false_positives,
    false_negatives,
    (100000 * true_positives // num_extracted + 5) // 10 / 10000 AS precision_score,
    (100000 * true_positives // greatest(num_expected, 1) + 5) // 10 / 10000 AS recall_score,
    (200000 * true_positives // (num_extracted + num_expected) + 5) // 10 / 10000 AS f1_score,
    extracted_codes_array, expected_codes_array, condition_notes
FROM code_matches
