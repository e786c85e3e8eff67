WITH charts AS (
    SELECT member_id AS patient_id, min(batch_number) || '-' || max(batch_number) AS batch_group_range
    FROM batched_events GROUP BY member_id
), usable AS (
    SELECT * FROM current_calls WHERE status = 'parsed'
), whole AS (
    SELECT patient_id, patient_id IS NOT NULL AND batch_group_range IS NOT NULL AS sent, response_id
    FROM charts LEFT JOIN (FROM usable WHERE experiment_id = 'default') USING (patient_id, batch_group_range)
), again AS (
    SELECT DISTINCT patient_id, batch_group_range, response_id
    FROM chunked_batch_groups
    SEMI JOIN (FROM whole WHERE sent AND response_id IS NULL) USING (patient_id)
    LEFT JOIN (FROM usable WHERE experiment_id = 'exp_001') USING (patient_id, batch_group_range)
    WHERE batch_group_range IS NOT NULL
), counts AS (
    SELECT patient_id, count(*) AS asked, count(response_id) AS parsed FROM again GROUP BY patient_id
), code_lists AS (
    SELECT patient_id, list_sort(list(DISTINCT icd10_code_normalized)) AS found
    FROM (SELECT patient_id, response_id FROM whole UNION ALL SELECT patient_id, response_id FROM again)
    JOIN call_items USING (response_id)
    WHERE icd10_code_normalized != '' GROUP BY patient_id
)
SELECT patient_id,
    CASE WHEN NOT sent THEN 'not_sent' WHEN response_id IS NOT NULL THEN 'whole_chart'
        WHEN parsed = asked THEN 'groups' WHEN parsed > 0 THEN 'partial' ELSE 'failed' END AS route,
    coalesce(asked, 0) AS fallback_requests, coalesce(parsed, 0) AS fallback_parsed, coalesce(found, []) AS codes
FROM whole LEFT JOIN counts USING (patient_id) LEFT JOIN code_lists USING (patient_id)
