WITH lines AS (
    SELECT *,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){3}') AS well_formed,
        CASE WHEN well_formed THEN [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM coder_uploads WHERE line_number > 1
)
SELECT line_id, file_name, line_number,
    CASE WHEN NOT well_formed THEN 'malformed' WHEN fields[1] IS NULL THEN 'no_member' ELSE 'ok' END AS status,
    fields[1] AS member_id, fields[2] AS expected_icd10_codes, fields[3] AS notes
FROM lines
