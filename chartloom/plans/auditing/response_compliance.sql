WITH items AS (
    SELECT response_id, count(*) AS items,
        count(*) FILTER (coalesce(justification, '') = '') AS bare,
        count(*) FILTER (len(regexp_extract_all(justification, '[.!?]([ \n]|$)')) > 3) AS wordy,
        count(*) FILTER (evidence_count = 0) AS unbacked
    FROM call_items GROUP BY ALL
), replies AS (
    SELECT *, status = 'parsed' AS parsed,
        coalesce(len([line FOR line IN string_split(batch_group_summary, E'\n') IF line != '']), 0) AS lines
    FROM current_calls LEFT JOIN items USING (response_id)
)
SELECT experiment_id, count(*) AS replies, count(*) FILTER (NOT parsed) AS unparsable,
    count(*) FILTER (parsed AND (body ->> '$.patient_id') IS DISTINCT FROM patient_id) AS wrong_patient,
    count(*) FILTER (parsed AND (body ->> '$.batch_group_range') IS DISTINCT FROM batch_group_range) AS wrong_range,
    count(*) FILTER (parsed AND json_type(body, '$.icd10_codes') IS DISTINCT FROM 'ARRAY') AS codes_not_array,
    count(*) FILTER (parsed AND lines NOT BETWEEN 5 AND 8) AS bad_summary,
    coalesce(sum(items), 0)::BIGINT AS code_items, coalesce(sum(bare), 0)::BIGINT AS no_justification,
    coalesce(sum(wordy), 0)::BIGINT AS long_justification, coalesce(sum(unbacked), 0)::BIGINT AS no_evidence
FROM replies
GROUP BY ALL
