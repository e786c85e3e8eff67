SELECT patient_id, group_number, batch_group_range,
    [
        {'role': 'system', 'content': system_message},
        {'role': 'user', 'content': prompt_intro || E'\n\nPATIENT ID: ' || patient_id
            || E'\nBATCH GROUP RANGE: ' || batch_group_range
            || E'\nDATE RANGE: ' || coalesce(min_date::VARCHAR, 'N/A') || ' to ' || coalesce(max_date::VARCHAR, 'N/A')
            || E'\n\nDATA:\n' || clinical_text || E'\n\n' || prompt_closing}
    ] AS messages,
    model_name, max_tokens, temperature
FROM chunked_batch_groups JOIN experiments ON experiment_id = 'exp_001'
