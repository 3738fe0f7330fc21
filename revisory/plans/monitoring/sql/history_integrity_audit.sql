-- uses: stored_versions
SELECT fact, cma_dguid, ref_year, metric_name,
       count(*) AS versions,
       count(*) FILTER (is_current) AS current_rows,
       count(*) FILTER (end_before < valid_from_ts) AS gap_count,
       count(*) FILTER (end_before > valid_from_ts) AS overlap_count,
       count(*) FILTER (valid_to_ts < valid_from_ts OR (is_current AND valid_to_ts IS NOT NULL)
                        OR (NOT is_current AND valid_to_ts IS NULL)) AS bad_rows
FROM (
    SELECT *, lag(coalesce(valid_to_ts, 'infinity')) OVER (
        PARTITION BY fact, cma_dguid, ref_year, metric_name
        ORDER BY valid_from_ts, valid_to_ts NULLS LAST, batch_id, record_hash) AS end_before
    FROM stored_versions
)
GROUP BY ALL
HAVING current_rows <> 1 OR gap_count > 0 OR overlap_count > 0 OR bad_rows > 0
