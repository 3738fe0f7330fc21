-- uses: process_new_batches
-- The ledger after a run, without the columns that hold the run's id and time.
SELECT * EXCLUDE (first_seen_at, processed_at, run_id)
FROM (
    SELECT * FROM batch_ledger ANTI JOIN process_new_batches USING (batch_id)
    UNION ALL BY NAME
    SELECT l.* REPLACE (v.status AS status, v.status_reason AS status_reason,
                        v.actual_record_count AS actual_record_count,
                        v.valid_record_count AS valid_record_count)
    FROM batch_ledger l JOIN process_new_batches v USING (batch_id)
    UNION ALL BY NAME
    SELECT v.*, subject, source_url, ingested_at, source_archive_sha256, data_csv_sha256,
           data_path, manifest_path
    FROM process_new_batches v JOIN latest_deliveries USING (batch_id)
    WHERE batch_id NOT IN (SELECT batch_id FROM batch_ledger)
)
