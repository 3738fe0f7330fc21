-- uses: baseline_comparison
SELECT row_number() OVER (ORDER BY c.cma_name, ref_year, cma_dguid) AS position,
       cma_dguid, cma_code, rtrim(cma_name, ' ') AS cma_name, province_name, ref_year,
       is_latest_year, population, population_yoy_pct,
       rebased AS population_index_baseline_eq_100,
       growth AS population_change_vs_baseline_pct,
       unemployment_rate_pct, unemployment_change AS unemployment_rate_change_vs_baseline_pp,
       participation_rate_pct, participation_change AS participation_rate_change_vs_baseline_pp,
       employment_rate_pct, employment_change AS employment_rate_change_vs_baseline_pp
FROM baseline_comparison c
