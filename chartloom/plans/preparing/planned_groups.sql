-- The groups that each experiment would send, with their prompts' estimated tokens.
SELECT experiment_id, patient_id, if(batch_group_size > 0, place // batch_group_size, 0) AS group_number,
    min(batch_number) || '-' || max(batch_number) AS batch_group_range,
    (coalesce(sum(text_length), 0) + any_value(length(system_message || prompt_intro || prompt_closing))) / 4 AS tokens
FROM experiments JOIN ordered_batches ON patient_id IS NOT NULL
GROUP BY ALL
HAVING batch_group_range IS NOT NULL
