WITH arrivals AS (
    SELECT member_id, batch_number, (batch_number - 1) // 8 AS slot, min(loaded_at) AS arrival
    FROM batched_events WHERE member_id IS NOT NULL AND batch_number >= 1 GROUP BY ALL
)
SELECT member_id AS patient_id, (8 * slot + 1) || '-' || (8 * slot + 8) AS batch_group_range,
    min(arrival) AS opened_at, max(arrival) AS ready_at
FROM arrivals
GROUP BY member_id, slot
HAVING count(*) = 8
