-- uses: merged_versions, settled_ledger, classified_rows
WITH matches AS (
    SELECT if(is_labour, 'labour', 'population') AS fact, c03 AS cma_dguid, ref_year,
           if(is_labour, c04, NULL) AS metric_name, batch_id, source_release_ts, turn, source_file,
           source_row_number, if(is_labour, c13, c12) AS raw_value,
           sha256(if(is_labour, concat_ws('|', c02, c03, c01, c04, c13, c07),
                     concat_ws('|', c02, c03, c01, c12, c06))) AS record_hash
    FROM classified_rows JOIN published_batches USING (batch_id)
    WHERE reason = 'VALID'
)
SELECT v.fact, v.cma_dguid, v.ref_year, v.metric_name, v.batch_id, v.record_hash, l.source_url,
       l.source_archive_sha256,
       min(m.source_file) FILTER (m.batch_id = v.batch_id) AS source_file,
       min(m.source_row_number) FILTER (m.batch_id = v.batch_id) AS source_row_number,
       min(m.raw_value) FILTER (m.batch_id = v.batch_id) AS raw_value,
       count(m.batch_id) AS matching_releases,
       arg_max(m.batch_id, m.turn) AS last_seen_batch_id,
       max(m.source_release_ts) AS last_seen_release_ts
FROM merged_versions v
LEFT JOIN settled_ledger l USING (batch_id)
LEFT JOIN matches m
       ON m.cma_dguid = v.cma_dguid AND m.ref_year = v.ref_year AND m.record_hash = v.record_hash
      AND m.metric_name IS NOT DISTINCT FROM v.metric_name
WHERE v.is_current
GROUP BY ALL
