WITH observed AS (
    SELECT model_name, response_id, prompt_tokens AS y, coalesce(sum(length(b.batched_events)), 0) AS x
    FROM parsed_calls
    JOIN experiments USING (experiment_id)
    LEFT JOIN batched_events b
        ON member_id = patient_id AND loaded_at <= called_at AND batch_number BETWEEN low AND high
    WHERE prompt_tokens IS NOT NULL
    GROUP BY ALL
)
SELECT model_name, count(*) AS calls,
    CASE WHEN count(DISTINCT x) > 1 THEN covar_pop(x, y) / var_pop(x) END AS tokens_per_char,
    avg(y) - tokens_per_char * avg(x) AS overhead_tokens,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) ** 2 END AS r_squared
FROM observed
GROUP BY model_name
