SELECT metric_name, ref_year, count(*) AS cma_count, sum(len(figures))::BIGINT AS version_count,
       count(*) FILTER (figures[-1] <> figures[1]) AS revised_count,
       avg(figures[-1] - figures[1]) AS mean_revision,
       avg(abs(figures[-1] - figures[1])) AS mean_absolute_revision,
       max(abs(figures[-1] - figures[1]))::DOUBLE AS max_absolute_revision
FROM (
    SELECT cma_dguid, metric_name, ref_year,
           list(metric_value ORDER BY valid_from_ts, valid_to_ts NULLS LAST, batch_id, record_hash)
               AS figures
    FROM labour_history GROUP BY ALL
)
GROUP BY ALL
