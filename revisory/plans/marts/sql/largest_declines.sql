-- uses: regional_outlook
SELECT row_number() OVER (ORDER BY employment_rate_change_since_baseline_pp NULLS LAST, cma_dguid)
           ::INT AS position,
       cma_dguid, cma_name, population_change_since_baseline_pct, unemployment_rate_pct,
       participation_rate_change_since_baseline_pp, employment_rate_change_since_baseline_pp,
       regional_quadrant
FROM regional_outlook
QUALIFY position <= 10
