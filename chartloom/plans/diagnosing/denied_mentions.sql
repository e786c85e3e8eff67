WITH sentences AS (
    SELECT member_id AS patient_id, batch_number, unnest(string_split_regex(b.batched_events, '\n|[.!?] ')) AS sentence
    FROM batched_events b
), pieces AS (
    SELECT patient_id, batch_number, regexp_extract_all(sentence, '[A-Za-z0-9.]+|[^A-Za-z0-9.]+') AS runs
    FROM sentences WHERE regexp_matches(sentence, '[A-Z][0-9]{2}')
), tokens AS (
    SELECT *, rtrim(unnest(runs), '.') AS icd10_code, generate_subscripts(runs, 1) AS place FROM pieces
), written AS (
    SELECT patient_id, batch_number, icd10_code, translate(coalesce(array_to_string(runs[:place - 1], ''), ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS earlier
    FROM tokens WHERE regexp_full_match(icd10_code, '[A-Z][0-9]{2}(\.[A-Z0-9]{1,4})?')
), judged AS (
    SELECT *, [
        cue FOR cue IN ['ruled out', 'no sign of', 'family history of', 'screened for']
        IF regexp_matches(earlier, '(^|[^a-z0-9])' || cue || '[^a-z0-9]')
    ] AS denying
    FROM written
)
SELECT experiment_id, patient_id, icd10_code, count(*) AS mentions, min(batch_number) AS first_batch,
    list_sort(list_distinct(flatten(list(denying)))) AS cues
FROM code_outcomes JOIN judged USING (patient_id, icd10_code)
WHERE outcome = 'fp'
GROUP BY experiment_id, patient_id, icd10_code
HAVING bool_and(len(denying) > 0)
