-- uses: published_batches
-- The population rows of published batches, of any gender and age group.
SELECT c03 AS cma_dguid, ref_year, c04 AS gender, c05 AS age_group, population,
       sha256(array_to_string([c02, c03, c01, c12, c06], '|')) AS record_hash,
       batch_id, source_row_number, source_release_ts, turn
FROM classified_rows JOIN published_batches USING (batch_id)
WHERE is_population AND starts_with(c03, '2021S0503') AND c04 IS NOT NULL AND c05 IS NOT NULL
  AND ref_year IS NOT NULL AND population IS NOT NULL
