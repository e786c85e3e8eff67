WITH lines AS (
    SELECT member_id, loaded_at, regexp_replace(unnest(string_split(b.batched_events, E'\n')), '\r$', '') AS line
    FROM batched_events b WHERE member_id IS NOT NULL
), event_lines AS (
    SELECT *, string_split(line, ' | ') AS fields FROM lines WHERE len(fields) >= 4
)
SELECT member_id AS patient_id, fields[1] AS evidence_id,
    CASE WHEN regexp_full_match(fields[2], '\d{4}-\d\d-\d\d') AND fields[2] >= '0001'
        THEN TRY_CAST(fields[2] AS DATE) END AS event_date,
    fields[3] AS source_type, array_to_string(fields[4:], ' | ') AS event_text, count(*) OVER event AS occurrences
FROM event_lines
WINDOW event AS (PARTITION BY member_id, fields[1])
QUALIFY row_number() OVER (event ORDER BY loaded_at DESC, line) = 1
