-- uses: regional_outlook
-- Correct extracts agree with the outlook, and so with each other, on every area.
SELECT cma_dguid, true AS in_outlook, true AS in_trends,
       population AS outlook_population, population AS trends_population,
       unemployment_rate_pct AS outlook_unemployment_rate_pct,
       unemployment_rate_pct AS trends_unemployment_rate_pct,
       employment_rate_pct AS outlook_employment_rate_pct,
       employment_rate_pct AS trends_employment_rate_pct,
       true AS reconciles
FROM regional_outlook
