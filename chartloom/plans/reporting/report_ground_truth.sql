SELECT member_id AS patient_id, expected_icd10_codes, notes FROM ground_truth
