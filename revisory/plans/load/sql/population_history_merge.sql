-- uses: merged_versions
SELECT cma_dguid, cma_name, province_name, ref_year, population, unit, record_hash,
       source_release_ts, batch_id, valid_from_ts, valid_to_ts, is_current
FROM merged_versions
WHERE fact = 'population'
