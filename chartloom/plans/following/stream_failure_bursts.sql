WITH failures AS (
    SELECT DISTINCT response_id, model_name, patient_id, called_at
    FROM llm_responses JOIN experiments USING (experiment_id) WHERE raw_response IS NULL
), gaps AS (
    SELECT *, called_at - lag(called_at) OVER (PARTITION BY model_name ORDER BY called_at) AS gap FROM failures
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 10 MINUTES) OVER (PARTITION BY model_name ORDER BY called_at) AS burst
    FROM gaps
)
SELECT model_name, min(called_at) AS first_failure_at, max(called_at) AS last_failure_at, count(*) AS failed_calls,
    count(DISTINCT patient_id) AS patients
FROM numbered
GROUP BY model_name, burst
HAVING count(*) >= 3
