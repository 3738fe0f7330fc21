-- uses: latest_deliveries
SELECT batch_id,
       row_number() OVER (ORDER BY d.source_release_ts NULLS LAST, batch_id) AS position,
       d.table_id, d.source_release_ts, d.source_loaded_at,
       CASE WHEN status IS NULL THEN 'NEW' WHEN status = 'QUARANTINED' THEN 'RETRY'
            ELSE 'RECOVERY' END AS cause
FROM latest_deliveries d LEFT JOIN batch_ledger USING (batch_id)
WHERE status IS NULL
   OR status NOT IN ('PUBLISHED', 'QUARANTINED')
   OR (status = 'QUARANTINED' AND d.source_loaded_at > processed_at)
