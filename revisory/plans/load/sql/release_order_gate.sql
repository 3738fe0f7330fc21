-- uses: pending_evidence
SELECT batch_id, table_id, source_release_ts, latest_published_release_ts,
       (source_release_ts < latest_published_release_ts) IS NOT TRUE AS passed,
       if(passed, NULL, epoch_us(latest_published_release_ts) // 1000000
                        - epoch_us(source_release_ts) // 1000000) AS seconds_behind
FROM pending_evidence
WHERE sound_metadata
