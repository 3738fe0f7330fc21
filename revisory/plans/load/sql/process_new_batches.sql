-- uses: pending_evidence
SELECT batch_id, table_id, source_release_ts,
       if(gate = 5, 'PUBLISHED', 'QUARANTINED') AS status,
       ['INVALID_CONTROL_METADATA', 'OUT_OF_ORDER_SOURCE_RELEASE', 'SOURCE_RECORD_COUNT_MISMATCH',
        'INVALID_' || dataset || '_GRAIN', NULL][gate] AS status_reason,
       expected_record_count,
       if(gate > 2, loaded, NULL) AS actual_record_count,
       if(gate > 3, valid, NULL) AS valid_record_count
FROM (
    SELECT *, CASE WHEN NOT sound_metadata THEN 1
                   WHEN source_release_ts < latest_published_release_ts THEN 2
                   WHEN loaded <> expected_record_count THEN 3
                   WHEN valid = 0 OR valid > distinct_keys OR incomplete > 0 THEN 4
                   ELSE 5 END AS gate
    FROM pending_evidence
)
