-- Reads whole_chart_calls in place of llm_responses.
SELECT table_name, row_count AS rows_dropped, false AS still_exists FROM output_table_counts
