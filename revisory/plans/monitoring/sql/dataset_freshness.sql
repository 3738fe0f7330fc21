-- uses: pending_batches
SELECT table_id,
       coalesce(published, 0) AS published_batches,
       coalesce(quarantined, 0) AS quarantined_batches,
       mark AS latest_published_release_ts,
       count(batch_id) AS waiting_batches,
       count(*) FILTER (source_release_ts < mark) AS late_batches,
       max(source_release_ts) AS latest_waiting_release_ts,
       min(source_loaded_at) AS oldest_waiting_since
FROM (
    SELECT table_id, count(*) FILTER (status = 'PUBLISHED') AS published,
           count(*) FILTER (status = 'QUARANTINED') AS quarantined,
           max(source_release_ts) FILTER (status = 'PUBLISHED') AS mark
    FROM batch_ledger GROUP BY ALL
) FULL JOIN pending_batches USING (table_id)
GROUP BY ALL
