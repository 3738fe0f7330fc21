SELECT * FROM (
    SELECT cma_dguid, ref_year,
           greatest(p.valid_from_ts, l.valid_from_ts) AS valid_from_ts,
           least(p.valid_to_ts, l.valid_to_ts) AS valid_to_ts,
           population, metric_value::DOUBLE AS unemployment_rate_pct,
           p.batch_id AS population_batch_id, l.batch_id AS labour_batch_id
    FROM population_history p JOIN labour_history l USING (cma_dguid, ref_year)
    WHERE metric_name = 'Unemployment rate'
)
WHERE valid_to_ts IS NULL OR valid_to_ts > valid_from_ts
