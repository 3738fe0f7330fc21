WITH numbered AS (
    SELECT *, row_number() OVER versions AS version_number,
           (lag(population) OVER versions)::HUGEINT AS base, population - base AS gain
    FROM population_history
    WINDOW versions AS (PARTITION BY cma_dguid, ref_year
                        ORDER BY valid_from_ts, valid_to_ts NULLS LAST, batch_id, record_hash)
)
SELECT cma_dguid, ref_year, version_number, batch_id, valid_from_ts AS revised_at,
       base::BIGINT AS previous_population, population,
       sign(gain) * sign(base) * ((20000 * abs(gain) + abs(base)) // nullif(2 * abs(base), 0)) / 100
           AS revision_pct,
       version_number > min(version_number) OVER (PARTITION BY cma_dguid, ref_year, population)
           AS is_revert
FROM numbered
QUALIFY gain <> 0
