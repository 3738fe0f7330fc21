-- uses: pending_batches, control_metadata_gate, batch_load_counts
-- Every pending batch with all that the gates look at.
SELECT d.*, gate.passed AS sound_metadata,
       (SELECT max(l.source_release_ts) FROM batch_ledger l
        WHERE l.table_id = d.table_id AND l.status = 'PUBLISHED') AS latest_published_release_ts,
       coalesce(counts.actual_record_count, 0) AS loaded,
       coalesce(counts.distinct_source_rows, 0) AS distinct_rows,
       coalesce(counts.valid_record_count, 0) AS valid,
       coalesce(counts.distinct_business_keys, 0) AS distinct_keys,
       coalesce(counts.incomplete_records, 0) AS incomplete,
       if(d.table_id = '17-10-0148-01', 'POPULATION', 'LABOUR') AS dataset
FROM latest_deliveries d
JOIN control_metadata_gate gate USING (batch_id)
LEFT JOIN batch_load_counts counts USING (batch_id)
WHERE batch_id IN (SELECT batch_id FROM pending_batches)
