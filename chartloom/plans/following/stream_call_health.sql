SELECT experiment_id, date_trunc('hour', called_at) AS window_start, count(*) AS calls,
    count(*) FILTER (status = 'failed') AS failed_calls, count(*) FILTER (status = 'unparsable') AS unparsable_calls,
    avg(latency_ms) AS mean_latency_ms, max(latency_ms) AS max_latency_ms
FROM parsed_calls
GROUP BY ALL
