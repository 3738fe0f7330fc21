-- uses: area_dimension, area_year_panel
SELECT cma_dguid, ref_year,
       (cma_dguid, ref_year) IN (SELECT (cma_dguid, ref_year) FROM area_year_panel) AS in_panel,
       count(population) > 0 AS has_population,
       count(DISTINCT metric_name) FILTER (metric_name IN (
           'Population', 'Labour force', 'Employment', 'Unemployment',
           'Unemployment rate', 'Participation rate', 'Employment rate'
       ))::INT AS labour_metrics
FROM (
    SELECT cma_dguid, unnest(
        (SELECT generate_series(min(ref_year), max(ref_year)) FROM area_year_panel)
    )::INT AS ref_year
    FROM area_dimension
) LEFT JOIN current_facts USING (cma_dguid, ref_year)
GROUP BY cma_dguid, ref_year
HAVING NOT has_population OR labour_metrics < 7
