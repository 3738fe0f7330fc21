-- uses: stored_versions
SELECT batch_id, status, published_records AS recorded_versions,
       coalesce(versions, 0) AS stored_versions,
       CASE WHEN status = 'PUBLISHED' THEN (published_records = coalesce(versions, 0)) IS TRUE
            ELSE published_records IS NULL AND versions IS NULL END AS consistent
FROM batch_ledger
FULL JOIN outcome_log USING (batch_id)
FULL JOIN (SELECT batch_id, count(*) AS versions FROM stored_versions GROUP BY ALL) USING (batch_id)
