-- uses: classified_rows
SELECT batch_id, source_row_number, c03 AS cma_dguid, c02 AS cma_name,
       string_split(c02, ', ')[-1] AS province_name, ref_year, population, c06 AS unit,
       sha256(array_to_string([c02, c03, c01, c12, c06], '|')) AS record_hash
FROM classified_rows
WHERE is_population AND reason = 'VALID'
