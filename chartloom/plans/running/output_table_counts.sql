-- Reads whole_chart_calls in place of llm_responses.
SELECT 'llm_sp_results' AS table_name, count(*) AS row_count FROM extraction_results
UNION ALL SELECT 'llm_extracted_codes', count(*) FROM extracted_codes
UNION ALL SELECT 'llm_call_log', count(*) FROM call_log
UNION ALL SELECT 'eval_code_matches', count(*) FROM code_matches
UNION ALL SELECT 'eval_metrics_per_record', count(*) FROM record_metrics
UNION ALL SELECT 'eval_experiment_summary', count(*) FROM experiment_summary
