WITH calls AS (
    SELECT *, prompt_tokens IS NOT NULL AND completion_tokens IS NOT NULL AS metered,
        status = 'unparsable' OR response_id NOT IN (SELECT response_id FROM current_calls) AS wasted
    FROM parsed_calls
), days AS (
    SELECT experiment_id, called_at::DATE AS call_date, count(*) AS calls, count(*) FILTER (metered) AS metered_calls,
        coalesce(sum(prompt_tokens) FILTER (metered), 0)::BIGINT AS prompt_tokens,
        coalesce(sum(completion_tokens) FILTER (metered), 0)::BIGINT AS completion_tokens,
        coalesce(sum(prompt_tokens + completion_tokens) FILTER (wasted), 0)::BIGINT AS wasted_tokens
    FROM calls GROUP BY ALL
)
SELECT *,
    sum(prompt_tokens + completion_tokens) OVER (PARTITION BY experiment_id ORDER BY call_date)::BIGINT
        AS tokens_to_date
FROM days
