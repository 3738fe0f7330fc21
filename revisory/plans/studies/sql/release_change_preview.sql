-- uses: labour_conform
WITH standing AS (
    SELECT * FROM labour_history WHERE is_current
), kinds AS (
    SELECT batch_id, (
        SELECT CASE WHEN count(*) = 0 THEN 'new'
                    WHEN bool_or(s.record_hash = r.record_hash) THEN 'unchanged'
                    WHEN bool_or(s.metric_value = r.metric_value) THEN 'respelled'
                    ELSE 'revised' END
        FROM standing s
        WHERE s.cma_dguid = r.cma_dguid AND s.ref_year = r.ref_year
          AND s.metric_name = r.metric_name
    ) AS kind
    FROM labour_conform r
), absent AS (
    SELECT batch_id, count(DISTINCT (cma_dguid, ref_year, metric_name)) AS keys
    FROM (SELECT DISTINCT batch_id, cma_dguid FROM labour_conform)
    JOIN (SELECT cma_dguid, ref_year, metric_name FROM standing) USING (cma_dguid)
    ANTI JOIN labour_conform USING (batch_id, cma_dguid, ref_year, metric_name)
    GROUP BY batch_id
)
SELECT batch_id,
       count(*) FILTER (kind = 'new') AS new_rows,
       count(*) FILTER (kind = 'unchanged') AS unchanged_rows,
       count(*) FILTER (kind = 'respelled') AS respelled_rows,
       count(*) FILTER (kind = 'revised') AS revised_rows,
       coalesce(max(keys), 0) AS absent_keys
FROM kinds LEFT JOIN absent USING (batch_id)
GROUP BY batch_id
