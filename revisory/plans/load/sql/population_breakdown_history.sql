-- uses: published_breakdowns
WITH counted AS (
    SELECT * FROM published_breakdowns
    QUALIFY row_number() OVER (PARTITION BY cma_dguid, ref_year, gender, age_group, batch_id
                               ORDER BY source_row_number DESC, record_hash DESC) = 1
), changed AS (
    SELECT * FROM counted
    QUALIFY record_hash IS DISTINCT FROM lag(record_hash) OVER (
        PARTITION BY cma_dguid, ref_year, gender, age_group ORDER BY turn)
)
SELECT cma_dguid, ref_year, gender, age_group, population, record_hash, batch_id,
       source_release_ts AS valid_from_ts,
       lead(source_release_ts) OVER releases AS valid_to_ts,
       lead(source_release_ts) OVER releases IS NULL AS is_current
FROM changed
WINDOW releases AS (PARTITION BY cma_dguid, ref_year, gender, age_group ORDER BY turn)
