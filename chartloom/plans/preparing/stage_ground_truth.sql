SELECT member_id AS patient_id, expected_icd10_codes AS expected_codes, notes AS condition_notes,
    string_split(replace(expected_codes, ' ', ''), ',') AS expected_codes_array,
    len(expected_codes_array) AS num_expected_codes
FROM ground_truth
