-- uses: stored_versions
-- The panel of the current rows, and of the rows in force on 30 June 2024.
WITH facts AS (
    SELECT 'current' AS vintage, * FROM stored_versions WHERE is_current
    UNION ALL
    SELECT 'mid-2024', * FROM stored_versions
    WHERE valid_from_ts <= '2024-06-30 00:00:00+00'
      AND coalesce(valid_to_ts, 'infinity') > '2024-06-30 00:00:00+00'
), names AS (
    SELECT vintage, cma_dguid, max(COLUMNS(['cma_name', 'province_name'])) FROM facts GROUP BY ALL
), people AS (
    SELECT vintage, cma_dguid, ref_year, max(population) AS population,
           max(source_release_ts) AS released
    FROM facts WHERE fact = 'population' GROUP BY ALL
), grown AS (
    SELECT p.*, earlier.population::HUGEINT AS base, p.population - base AS gain
    FROM people p ASOF LEFT JOIN people earlier
        ON p.vintage = earlier.vintage AND p.cma_dguid = earlier.cma_dguid
        AND p.ref_year > earlier.ref_year
), work AS (
    SELECT vintage, cma_dguid, ref_year, map(list(metric_name), list(value)) AS metrics,
           max(released) AS released
    FROM (
        SELECT vintage, cma_dguid, ref_year, metric_name, max(metric_value) AS value,
               max(source_release_ts) AS released
        FROM facts WHERE fact = 'labour' GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT vintage, cma_dguid, cma_dguid[-3:] AS cma_code, cma_name, province_name, ref_year,
       population,
       sign(gain) * sign(base) * ((20000 * abs(gain) + abs(base)) // nullif(2 * abs(base), 0)) / 100
           AS population_yoy_pct,
       metrics['Population']::DOUBLE AS working_age_population_thousands,
       metrics['Labour force']::DOUBLE AS labour_force_thousands,
       metrics['Employment']::DOUBLE AS employment_thousands,
       metrics['Unemployment']::DOUBLE AS unemployment_thousands,
       metrics['Unemployment rate']::DOUBLE AS unemployment_rate_pct,
       metrics['Participation rate']::DOUBLE AS participation_rate_pct,
       metrics['Employment rate']::DOUBLE AS employment_rate_pct,
       grown.released AS population_source_release_ts,
       work.released AS labour_source_release_ts
FROM grown JOIN work USING (vintage, cma_dguid, ref_year) JOIN names USING (vintage, cma_dguid)
