-- uses: published_batches, conformed_figures, stored_versions
-- Both histories after a run. Any open row ends at the next release of its key with another hash.
WITH incoming AS (
    SELECT *, lag(record_hash) OVER (PARTITION BY cma_dguid, ref_year, metric_name ORDER BY turn)
                  AS hash_before
    FROM conformed_figures JOIN published_batches USING (batch_id)
), opened AS (
    SELECT * EXCLUDE (is_current), 0 AS turn FROM stored_versions WHERE is_current
    UNION ALL BY NAME
    SELECT * EXCLUDE (source_row_number, hash_before), source_release_ts AS valid_from_ts
    FROM incoming i
    WHERE hash_before <> record_hash OR hash_before IS NULL AND NOT EXISTS (
        SELECT 1 FROM stored_versions s
        WHERE s.is_current AND s.record_hash = i.record_hash AND s.cma_dguid = i.cma_dguid
          AND s.ref_year = i.ref_year AND s.metric_name IS NOT DISTINCT FROM i.metric_name
    )
), ended AS (
    SELECT *, (
        SELECT min(i.source_release_ts) FROM incoming i
        WHERE i.turn > o.turn AND i.record_hash <> o.record_hash AND i.cma_dguid = o.cma_dguid
          AND i.ref_year = o.ref_year AND i.metric_name IS NOT DISTINCT FROM o.metric_name
    ) AS closed_at
    FROM opened o
)
SELECT * EXCLUDE (turn, closed_at) REPLACE (coalesce(closed_at, valid_to_ts) AS valid_to_ts),
       closed_at IS NULL AS is_current,
       CASE WHEN turn > 0 THEN 'ADDED' WHEN closed_at IS NOT NULL THEN 'CLOSED' END AS change_type
FROM ended
UNION ALL BY NAME
SELECT * FROM stored_versions WHERE NOT is_current
