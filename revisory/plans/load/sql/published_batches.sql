-- uses: process_new_batches
SELECT batch_id, source_release_ts, row_number() OVER (ORDER BY source_release_ts, batch_id) AS turn
FROM process_new_batches
WHERE status = 'PUBLISHED'
