WITH counts AS (
    SELECT experiment_id, date_trunc('month', extracted_at)::DATE AS month_start, icd10_code_normalized AS code,
        count(DISTINCT patient_id) AS n
    FROM extracted_codes WHERE code != '' GROUP BY ALL
), months AS (
    SELECT experiment_id, month_start, sum(n)::BIGINT AS assignments,
        lag(month_start) OVER by_time AS earlier, lag(assignments) OVER by_time AS earlier_assignments
    FROM counts GROUP BY experiment_id, month_start WINDOW by_time AS (PARTITION BY experiment_id ORDER BY month_start)
), changes AS (
    SELECT m.experiment_id, m.month_start, code, bool_or(c.month_start = m.month_start) AS present,
        sum(if(c.month_start = m.month_start, n * earlier_assignments, -n * assignments)) AS rise
    FROM months m JOIN counts c ON c.experiment_id = m.experiment_id AND c.month_start IN (m.month_start, earlier)
    WHERE earlier IS NOT NULL GROUP BY ALL
)
SELECT experiment_id, month_start, assignments, sum(abs(rise)) / (2 * assignments * earlier_assignments) AS drift,
    first(code ORDER BY rise DESC, code) FILTER (present) AS top_riser
FROM months LEFT JOIN changes USING (experiment_id, month_start)
GROUP BY experiment_id, month_start, assignments, earlier_assignments
