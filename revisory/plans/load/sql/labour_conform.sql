-- uses: classified_rows
SELECT batch_id, source_row_number, c03 AS cma_dguid, c02 AS cma_name,
       string_split(c02, ', ')[-1] AS province_name, ref_year, c04 AS metric_name, metric_value,
       c07 AS unit, sha256(array_to_string([c02, c03, c01, c04, c13, c07], '|')) AS record_hash
FROM classified_rows
WHERE is_labour AND reason = 'VALID'
