WITH answers AS (
    SELECT experiment_id, patient_id, batch_group_range, response_id,
        list_distinct(list(nullif(icd10_code_normalized, ''))) AS codes
    FROM parsed_calls LEFT JOIN call_items USING (response_id) WHERE status = 'parsed' GROUP BY ALL
), requests AS (
    SELECT experiment_id, count(*) AS calls, list_unique(flatten(list(codes))) AS in_any,
        len(list_reduce(list(codes), lambda a, b: list_intersect(a, b))) AS in_all
    FROM answers GROUP BY experiment_id, patient_id, batch_group_range HAVING calls >= 2
)
SELECT experiment_id, count(*) AS repeated_requests, sum(calls)::BIGINT AS calls,
    count(*) FILTER (in_all = in_any) AS stable_requests, avg(if(in_any = 0, 1, in_all / in_any)) AS mean_overlap
FROM requests
GROUP BY ALL
