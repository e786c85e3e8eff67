WITH numbers AS (
    SELECT member_id, batch_number, count(*) AS copies, count(DISTINCT b.batched_events) AS texts,
        min(loaded_at) AS arrival
    FROM batched_events b WHERE member_id IS NOT NULL AND batch_number IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT *, batch_number - lag(batch_number) OVER (PARTITION BY member_id ORDER BY batch_number) - 1 AS gap,
        EXISTS (
            SELECT 1 FROM numbers h
            WHERE h.member_id = n.member_id AND h.batch_number > n.batch_number AND h.arrival < n.arrival
        ) AS late
    FROM numbers n
)
SELECT member_id AS patient_id, count(*) AS batches, sum(copies)::BIGINT - count(*) AS surplus_rows,
    max(batch_number) - min(batch_number) + 1 - count(*) AS missing_numbers, coalesce(max(gap), 0) AS longest_gap,
    count(*) FILTER (texts > 1) AS conflicting_batches, count(*) FILTER (late) AS late_batches
FROM compared
GROUP BY ALL
