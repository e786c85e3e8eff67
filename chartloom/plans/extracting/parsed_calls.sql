-- Every distinct call with its envelope, reply text, parsed body and status.
WITH enveloped AS (
    SELECT DISTINCT *, TRY_CAST(raw_response AS JSON) AS envelope FROM llm_responses
), unwrapped AS (
    SELECT *,
        coalesce(envelope ->> '$.choices[0].messages', envelope ->> '$.choices[0].message', raw_response)
            AS llm_response,
        TRY_CAST(regexp_replace(regexp_replace(llm_response, '^\s*```[a-z]*\s*', ''), '\s*```\s*$', '') AS JSON) AS lax
    FROM enveloped
), repeated_keys AS (
    SELECT DISTINCT response_id, true AS ambiguous FROM unwrapped, json_tree(lax) node
    GROUP BY response_id, node.parent, node.key HAVING count(*) > 1
)
SELECT * EXCLUDE (lax, ambiguous),
    CASE WHEN ambiguous IS NULL THEN lax END AS body,
    CASE WHEN raw_response IS NULL THEN 'failed' WHEN body IS NULL THEN 'unparsable' ELSE 'parsed' END AS status,
    nullif(json_normalize(body -> '$.icd10_codes')::VARCHAR, 'null') AS icd10_codes_json,
    body ->> '$.batch_group_summary' AS batch_group_summary,
    coalesce(json_array_length(body, '$.icd10_codes'), 0)::BIGINT AS num_codes_extracted,
    TRY_CAST(regexp_extract(batch_group_range, '^([0-9]+)-([0-9]+)$', 1) AS HUGEINT) AS low,
    TRY_CAST(regexp_extract(batch_group_range, '^([0-9]+)-([0-9]+)$', 2) AS HUGEINT) AS high,
    CASE WHEN json_type(envelope, '$.usage.prompt_tokens') IN ('BIGINT', 'UBIGINT')
        THEN (envelope ->> '$.usage.prompt_tokens')::BIGINT END AS prompt_tokens,
    CASE WHEN json_type(envelope, '$.usage.completion_tokens') IN ('BIGINT', 'UBIGINT')
        THEN (envelope ->> '$.usage.completion_tokens')::BIGINT END AS completion_tokens
FROM unwrapped LEFT JOIN repeated_keys USING (response_id)
