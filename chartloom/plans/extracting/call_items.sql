-- The code items of every parsed call, superseded or not.
WITH items AS (
    SELECT response_id, item.value AS item,
        row_number() OVER (PARTITION BY response_id ORDER BY item.id) - 1 AS code_index
    FROM parsed_calls, json_each(icd10_codes_json) item
)
SELECT response_id, code_index,
    item ->> '$.code' AS icd10_code,
    upper(regexp_replace(icd10_code, '[^A-Za-z0-9.]', '', 'g')) AS icd10_code_normalized,
    item ->> '$.justification' AS justification,
    nullif((item -> '$.evidence')::VARCHAR, 'null') AS evidence_json,
    coalesce(json_array_length(item, '$.evidence'), 0)::BIGINT AS evidence_count
FROM items
WHERE replace(icd10_code, ' ', '') != ''
