-- uses: latest_deliveries
SELECT batch_id, expected_record_count, coalesce(loaded, 0) AS loaded_rows, last_loaded_at,
       CASE WHEN deliveries IS NULL THEN 'UNANNOUNCED'
            WHEN coalesce(expected_record_count, 0) <= 0 THEN 'BAD_COUNT'
            WHEN loaded_rows < expected_record_count THEN 'INCOMPLETE'
            WHEN loaded_rows > expected_record_count THEN 'OVERFULL'
            ELSE 'COMPLETE' END AS state
FROM (SELECT batch_id, count(*) AS loaded, max(source_loaded_at) AS last_loaded_at
      FROM source_rows GROUP BY ALL)
FULL JOIN latest_deliveries USING (batch_id)
WHERE batch_id NOT IN (SELECT batch_id FROM batch_ledger WHERE status = 'PUBLISHED')
