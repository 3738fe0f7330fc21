-- uses: settled_ledger, population_history_merge, labour_history_merge
WITH totals AS (
    SELECT count(*) FILTER (status = 'PUBLISHED') AS published,
           count(*) FILTER (status = 'QUARANTINED') AS quarantined,
           (SELECT count(*) FROM settled_ledger) AS ledger,
           (SELECT count(*) FROM population_history_merge) AS population,
           (SELECT count(*) FROM labour_history_merge) AS labour
    FROM process_new_batches
)
SELECT 1 AS attempt, 'FAILED' AS status, 0 AS batches_published, 0 AS batches_quarantined,
       (SELECT count(*) FROM batch_ledger) AS ledger_rows,
       (SELECT count(*) FROM population_history) AS population_versions,
       (SELECT count(*) FROM labour_history) AS labour_versions
UNION ALL
SELECT 2, if(quarantined = 0, 'SUCCEEDED', 'COMPLETED_WITH_QUARANTINE'), * FROM totals
UNION ALL
SELECT 3, 'SUCCEEDED', 0, 0, ledger, population, labour FROM totals
