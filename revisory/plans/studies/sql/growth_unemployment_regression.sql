-- uses: regional_outlook
SELECT *, intercept + slope * population_change_since_baseline_pct AS predicted_rate_pct
FROM (
    SELECT cma_dguid, population_change_since_baseline_pct, unemployment_rate_pct,
           nullif(regr_slope(unemployment_rate_pct, population_change_since_baseline_pct) OVER (),
                  'NaN'::DOUBLE) AS slope,
           regr_intercept(unemployment_rate_pct, population_change_since_baseline_pct) OVER ()
               AS intercept
    FROM regional_outlook
    WHERE population_change_since_baseline_pct IS NOT NULL AND unemployment_rate_pct IS NOT NULL
)
