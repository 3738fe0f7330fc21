-- uses: stored_versions
SELECT fact, cma_dguid, cma_name, province_name, ref_year, population, metric_name, metric_value,
       unit, source_release_ts, batch_id
FROM stored_versions
WHERE is_current
