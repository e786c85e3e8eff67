SELECT coalesce(sum(num_codes_extracted), 0)::BIGINT AS total_codes, count(*) AS patients FROM extraction_results
