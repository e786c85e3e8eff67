SELECT experiment_id,
    CASE
        WHEN (envelope ->> '$.choices[0].messages') IS NOT NULL THEN 'choices[0].messages'
        WHEN (envelope ->> '$.choices[0].message') IS NOT NULL THEN 'choices[0].message'
        ELSE 'bare'
    END AS text_location,
    regexp_matches(llm_response, '^\s*```') AS fenced,
    count(*) AS replies, count(*) FILTER (status = 'parsed') AS parsed
FROM parsed_calls
WHERE status != 'failed'
GROUP BY ALL
