-- uses: control_metadata_gate, batch_load_counts, population_conform
WITH passing AS (
    SELECT batch_id, source_release_ts
    FROM latest_deliveries
    JOIN control_metadata_gate USING (batch_id)
    JOIN batch_load_counts USING (batch_id)
    WHERE passed AND actual_record_count = expected_record_count
      AND valid_record_count = distinct_business_keys AND incomplete_records = 0
), changed AS (
    SELECT * FROM population_conform JOIN passing USING (batch_id)
    QUALIFY record_hash IS DISTINCT FROM lag(record_hash) OVER (
        PARTITION BY cma_dguid, ref_year ORDER BY source_release_ts, batch_id)
)
SELECT cma_dguid, cma_name, province_name, ref_year, population, unit, record_hash,
       source_release_ts, batch_id, source_release_ts AS valid_from_ts,
       lead(source_release_ts) OVER releases AS valid_to_ts,
       lead(source_release_ts) OVER releases IS NULL AS is_current
FROM changed
WINDOW releases AS (PARTITION BY cma_dguid, ref_year ORDER BY source_release_ts, batch_id)
