-- uses: latest_deliveries
SELECT batch_id, table_id, failed_rules = '' AS passed, failed_rules
FROM (
    SELECT *, 'releases/' || table_id || '/batch_id=' || batch_id || '/' AS folder, concat_ws(
        ',',
        if(expected_record_count > 0, NULL, 'COUNT'),
        if(source_release_ts IS NULL, 'RELEASE_TIME', NULL),
        if(ingested_at IS NULL, 'INGESTED_AT', NULL),
        if(table_id IN (SELECT table_id FROM dataset_catalog), NULL, 'TABLE'),
        if(regexp_full_match(batch_id, '[0-9]{8}-[0-9a-f]{16}'), NULL, 'BATCH_ID'),
        if(starts_with(batch_id, left(replace(table_id, '-', ''), 8) || '-'), NULL, 'PRODUCT'),
        if(regexp_full_match(source_archive_sha256, '[0-9a-f]{64}'), NULL, 'ARCHIVE_HASH'),
        if(regexp_full_match(data_csv_sha256, '[0-9a-f]{64}'), NULL, 'DATA_HASH'),
        if(data_path = folder || 'data.csv', NULL, 'DATA_PATH'),
        if(manifest_path = folder || 'manifest.json', NULL, 'MANIFEST_PATH')
    ) AS failed_rules
    FROM latest_deliveries
)
