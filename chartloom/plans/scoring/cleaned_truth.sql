-- The label rows with each list's pieces normalised, and without empty and repeated ones.
SELECT member_id, notes, nullif(array_to_string(list_distinct([
    nullif(upper(regexp_replace(piece, '[^A-Za-z0-9.]', '', 'g')), '')
    FOR piece IN string_split(expected_icd10_codes, ',')
]), ','), '') AS expected_icd10_codes
FROM ground_truth
