SELECT batch_id, table_id, subject, source_release_ts, COLUMNS('_record_count$'),
       COLUMNS('^status'), first_seen_at, processed_at,
       epoch_us(processed_at) // 1000000 - epoch_us(first_seen_at) // 1000000 AS processing_seconds,
       run_id
FROM batch_ledger
