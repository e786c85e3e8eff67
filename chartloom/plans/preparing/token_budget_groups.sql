WITH RECURSIVE sizes AS MATERIALIZED (
    SELECT patient_id, place, batch_number, coalesce(estimated_tokens, 0) AS tokens FROM ordered_batches
), packed AS (
    SELECT *, 0::BIGINT AS group_number, tokens AS total FROM sizes WHERE place = 0
    UNION ALL
    SELECT s.*, group_number + (total + s.tokens > 2000)::INT, if(total + s.tokens > 2000, 0, total) + s.tokens
    FROM packed p JOIN sizes s ON s.patient_id IS NOT DISTINCT FROM p.patient_id AND s.place = p.place + 1
)
SELECT patient_id, group_number, count(*) AS batch_count,
    min(batch_number) || '-' || max(batch_number) AS batch_group_range,
    sum(tokens) AS estimated_tokens, sum(tokens) > 2000 AS over_budget
FROM packed
GROUP BY ALL
