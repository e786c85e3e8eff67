SELECT experiment_id, count(tokens) AS planned_calls, coalesce(sum(tokens), 0) AS estimated_tokens,
    max(tokens) AS largest_prompt_tokens, count(*) FILTER (tokens > 8000) AS oversized_prompts,
    count(tokens) * max_tokens AS max_reply_tokens
FROM experiments LEFT JOIN planned_groups USING (experiment_id)
GROUP BY experiment_id, max_tokens
