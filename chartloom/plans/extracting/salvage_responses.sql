WITH rejected AS (
    SELECT *,
        TRY_CAST(regexp_extract(llm_response, '(?s)\{.*\}') AS JSON) AS lax,
        regexp_extract_all(llm_response, '"code"\s*:\s*"([^"\\]*)"', 1) AS fragments
    FROM parsed_calls WHERE status = 'unparsable'
), repeated_keys AS (
    SELECT response_id FROM rejected, json_tree(lax) node
    GROUP BY response_id, node.parent, node.key HAVING count(*) > 1
), whole AS (
    SELECT response_id,
        (SELECT list(item.value ->> '$.code') FROM json_each(lax -> '$.icd10_codes') item) AS listed
    FROM rejected WHERE lax IS NOT NULL AND response_id NOT IN (SELECT response_id FROM repeated_keys)
)
SELECT r.response_id, experiment_id, patient_id, batch_group_range,
    if(w.response_id IS NOT NULL, 'object', if(len(fragments) > 0, 'fragments', 'none')) AS method,
    list_sort(list_distinct([
        nullif(upper(regexp_replace(code, '[^A-Za-z0-9.]', '', 'g')), '')
        FOR code IN if(w.response_id IS NULL, fragments, coalesce(listed, []))
    ])) AS codes
FROM rejected r LEFT JOIN whole w ON r.response_id = w.response_id
