-- uses: outlook_export
SELECT position, cma_dguid, cma_name, province_name, population,
       population_change_since_baseline_pct, unemployment_rate_pct,
       employment_rate_change_since_baseline_pp, regional_quadrant
FROM outlook_export
