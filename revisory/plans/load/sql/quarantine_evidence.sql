-- uses: process_new_batches
-- The quarantine rows of a run, without its id and time and the JSON text.
SELECT batch_id, e.table_id, status_reason AS reason,
       if(reason LIKE 'OUT_OF_ORDER%', e.source_release_ts, NULL) AS source_release_ts,
       if(reason LIKE 'OUT_OF_ORDER%', e.latest_published_release_ts, NULL)
           AS latest_published_release_ts,
       if(reason LIKE '%MISMATCH', e.expected_record_count, NULL) AS expected,
       if(reason LIKE '%MISMATCH', loaded, NULL) AS actual,
       if(reason LIKE '%GRAIN', valid, NULL) AS valid_records,
       if(reason LIKE '%GRAIN', distinct_keys, NULL) AS distinct_business_keys
FROM pending_evidence e JOIN process_new_batches USING (batch_id)
WHERE status = 'QUARANTINED'
