SELECT table_id, status_reason, count(*) AS batches,
       count(*) FILTER (redelivered) AS redelivered_batches,
       min(processed_at) FILTER (NOT redelivered) AS oldest_unanswered_at
FROM (
    SELECT *, EXISTS (SELECT 1 FROM batch_control c
                      WHERE c.batch_id = l.batch_id AND c.source_loaded_at > l.processed_at)
                  AS redelivered
    FROM batch_ledger l
    WHERE status = 'QUARANTINED'
)
GROUP BY ALL
