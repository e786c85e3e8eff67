WITH winners AS (
    SELECT member_id, expected_icd10_codes, notes, line_id
    FROM load_truth_uploads JOIN coder_uploads USING (line_id)
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY uploaded_at DESC, line_id DESC) = 1
)
SELECT member_id, expected_icd10_codes, notes,
    if(member_id IN (SELECT member_id FROM ground_truth), 'updated', 'inserted') AS last_action, line_id
FROM winners
UNION ALL
SELECT member_id, expected_icd10_codes, notes, 'kept', NULL FROM ground_truth ANTI JOIN winners USING (member_id)
