WITH batches AS (
    SELECT *, count(member_id || batch_number) OVER (PARTITION BY member_id, batch_number) AS alike FROM batched_events
), labels AS (
    SELECT *, count(member_id) OVER (PARTITION BY member_id) AS alike,
        EXISTS (SELECT 1 FROM batched_events b WHERE b.member_id = g.member_id) AS charted
    FROM ground_truth g
), totals AS (
    SELECT 'batched_events' AS table_name, count(*) AS total_rows,
        count(*) FILTER (member_id IS NULL) AS null_member_id,
        count(*) FILTER (member_id LIKE ' %' OR member_id LIKE '% ') AS padded_member_id,
        count(*) FILTER (alike > 1) AS repeated_key,
        count(*) FILTER (batch_number IS NULL) AS null_batch_number,
        count(*) FILTER (batched_events IS NULL OR batched_events = '') AS empty_text,
        count(*) FILTER (min_event_date IS NULL OR max_event_date IS NULL) AS null_dates,
        count(*) FILTER (min_event_date > max_event_date) AS reversed_dates
    FROM batches
    UNION ALL BY NAME
    SELECT 'ground_truth' AS table_name, count(*) AS total_rows,
        count(*) FILTER (member_id IS NULL) AS null_member_id,
        count(*) FILTER (member_id LIKE ' %' OR member_id LIKE '% ') AS padded_member_id,
        count(*) FILTER (alike > 1) AS repeated_key,
        count(*) FILTER (expected_icd10_codes IS NULL) AS null_codes,
        count(member_id) FILTER (NOT charted) AS no_batches
    FROM labels
)
SELECT table_name, check_name, failing_rows, total_rows
FROM totals UNPIVOT (failing_rows FOR check_name IN (COLUMNS(* EXCLUDE (table_name, total_rows))))
