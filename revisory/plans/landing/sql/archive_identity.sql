SELECT download_id, table_id, product_id, sha256, size_bytes, batch_id,
       folder || 'source.zip' AS archive_path,
       folder || 'data.csv' AS data_path,
       folder || 'manifest.json' AS manifest_path,
       folder || '_READY.csv' AS ready_path,
       CASE WHEN size_bytes = 0 THEN 'EMPTY_DOWNLOAD' END AS error
FROM (
    SELECT download_id, table_id,
           left(replace(table_id, '-', ''), 8) AS product_id,
           octet_length(content) AS size_bytes,
           CASE WHEN size_bytes > 0 THEN sha256(content) END AS sha256,
           product_id || '-' || left(sha256, 16) AS batch_id,
           'releases/' || table_id || '/batch_id=' || batch_id || '/' AS folder
    FROM source_archives
)
