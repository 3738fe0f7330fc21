-- uses: process_new_batches
-- The quality results of a run, without its id and time.
SELECT batch_id, check_name, 'ERROR' AS severity, actual = expected AS passed,
       actual::VARCHAR AS actual_value, expected::VARCHAR AS expected_value
FROM pending_evidence e
JOIN process_new_batches verdict USING (batch_id),
LATERAL (VALUES
    ('SOURCE_RECORD_COUNT', loaded, e.expected_record_count, verdict.actual_record_count),
    ('SOURCE_FILE_UNIQUENESS', distinct_rows, loaded, verdict.actual_record_count),
    (dataset || '_BUSINESS_KEY_UNIQUENESS', valid - distinct_keys, 0, verdict.valid_record_count)
) AS checks (check_name, actual, expected, reached)
WHERE reached IS NOT NULL
