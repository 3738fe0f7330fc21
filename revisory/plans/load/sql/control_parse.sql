-- uses: latest_deliveries
SELECT batch_id, table_id, dataset_catalog.subject AS dataset_subject, expected_record_count,
       ingested_at, source_release_ts, source_loaded_at, deliveries
FROM latest_deliveries LEFT JOIN dataset_catalog USING (table_id)
