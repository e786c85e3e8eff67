-- Each request's latest answered call.
SELECT * FROM parsed_calls
WHERE raw_response IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY experiment_id, patient_id, batch_group_range ORDER BY called_at DESC, response_id DESC
) = 1
