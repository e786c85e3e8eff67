SELECT member_id AS patient_id, batch_number, loaded_at, response_id, called_at AS answered_at,
    (epoch_us(called_at) - epoch_us(loaded_at)) // 1000000 AS wait_seconds
FROM batched_events
LEFT JOIN (SELECT * FROM parsed_calls WHERE experiment_id = 'exp_001' AND raw_response IS NOT NULL) c
    ON c.patient_id = member_id AND batch_number BETWEEN low AND high
    AND called_at BETWEEN loaded_at AND loaded_at + INTERVAL 36 HOURS
WHERE member_id IS NOT NULL AND batch_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY member_id, batch_number, loaded_at ORDER BY called_at, response_id) = 1
