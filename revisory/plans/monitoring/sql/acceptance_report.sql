-- uses: quality_summary, reconciliation
WITH published AS (
    SELECT batch_id, true AS is_published, expected_record_count, actual_record_count,
           valid_record_count, check_count, passed_check_count, failed_error_count,
           reconciles AS is_reconciled
    FROM batch_ledger
    LEFT JOIN quality_summary USING (batch_id)
    LEFT JOIN reconciliation USING (batch_id)
    WHERE status = 'PUBLISHED'
)
SELECT if(grouping(table_id) = 1, 'ALL', 'DATASET') AS level, table_id, count(*) AS batches,
       count(is_published) AS published_batches,
       coalesce(sum(p.expected_record_count), 0)::BIGINT AS expected_rows,
       coalesce(sum(p.actual_record_count), 0)::BIGINT AS loaded_rows,
       coalesce(sum(p.valid_record_count), 0)::BIGINT AS conformed_rows,
       coalesce(sum(check_count), 0)::BIGINT AS checks,
       coalesce(sum(passed_check_count), 0)::BIGINT AS checks_passed,
       coalesce(sum(failed_error_count), 0)::BIGINT AS checks_failed,
       count(is_published) - count(check_count) AS unchecked_batches,
       count(*) FILTER (is_reconciled) AS reconciled_batches,
       published_batches > 0 AND published_batches = reconciled_batches AS reconciles
FROM batch_ledger LEFT JOIN published p USING (batch_id)
GROUP BY ROLLUP (table_id)
