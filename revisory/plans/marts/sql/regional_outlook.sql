-- uses: baseline_comparison
SELECT cma_dguid, cma_code, rtrim(cma_name, ' ') AS cma_name, province_name, ref_year, population,
       gain::BIGINT AS population_change_since_baseline,
       growth AS population_change_since_baseline_pct,
       population_yoy_pct,
       unemployment_rate_pct, unemployment_change AS unemployment_rate_change_since_baseline_pp,
       participation_rate_pct, participation_change AS participation_rate_change_since_baseline_pp,
       employment_rate_pct, employment_change AS employment_rate_change_since_baseline_pp,
       (median(growth::DECIMAL(30, 4)) OVER ())::DOUBLE AS median_population_change_pct,
       (median(unemployment_rate_pct::DECIMAL(30, 4)) OVER ())::DOUBLE
           AS median_unemployment_rate_pct,
       if(growth IS NULL OR unemployment_rate_pct IS NULL, 'LOWER_GROWTH_HIGHER',
          if(growth >= median_population_change_pct, 'HIGHER', 'LOWER') || '_GROWTH_'
          || if(unemployment_rate_pct <= median_unemployment_rate_pct, 'LOWER', 'HIGHER')
       ) || '_UNEMPLOYMENT' AS regional_quadrant
FROM baseline_comparison
WHERE is_latest_year
