-- uses: control_metadata_gate, population_conform
SELECT cma_dguid, ref_year, population, record_hash, batch_id, source_release_ts
FROM population_conform c
JOIN latest_deliveries USING (batch_id)
JOIN control_metadata_gate USING (batch_id)
WHERE passed
QUALIFY row_number() OVER (
    PARTITION BY cma_dguid, ref_year
    ORDER BY source_release_ts DESC, batch_id DESC, c.source_row_number DESC, record_hash DESC) = 1
