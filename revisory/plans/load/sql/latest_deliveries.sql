SELECT *,
       if(regexp_full_match(source_record_count, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*'),
          try_cast(source_record_count AS DECIMAL(18, 0))::BIGINT, NULL) AS expected_record_count,
       try_cast(ingested_at_utc AS TIMESTAMPTZ) AS ingested_at,
       coalesce(try_cast(source_last_modified_utc AS TIMESTAMPTZ), ingested_at)
           AS source_release_ts,
       count(*) OVER (PARTITION BY batch_id) AS deliveries
FROM batch_control
QUALIFY row_number() OVER (
    PARTITION BY batch_id
    ORDER BY source_loaded_at DESC, source_row_number DESC, table_id DESC, subject DESC,
             source_url DESC, source_last_modified_utc DESC NULLS LAST, ingested_at_utc DESC,
             source_archive_sha256 DESC, data_csv_sha256 DESC, source_record_count DESC,
             data_path DESC, manifest_path DESC, source_file DESC
) = 1
