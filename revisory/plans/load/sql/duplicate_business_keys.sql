-- uses: conformed_figures
SELECT batch_id, cma_dguid, ref_year, metric_name,
       count(*) AS row_count,
       count(DISTINCT record_hash) AS distinct_hashes,
       count(DISTINCT population) + count(DISTINCT metric_value) AS distinct_values,
       min(source_row_number) AS first_row_number,
       max(source_row_number) AS last_row_number
FROM conformed_figures
GROUP BY ALL
HAVING count(*) > 1
