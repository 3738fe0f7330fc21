-- uses: regional_outlook
SELECT row_number() OVER (ORDER BY population_change_since_baseline_pct DESC NULLS LAST, cma_dguid)
           AS position,
       *
FROM regional_outlook
