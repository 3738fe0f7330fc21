-- uses: merged_versions
SELECT change_type, fact, cma_dguid, cma_name, province_name, ref_year, population, unit,
       record_hash, source_release_ts, batch_id, valid_from_ts, valid_to_ts, is_current,
       metric_name, metric_value
FROM merged_versions
WHERE change_type IS NOT NULL
