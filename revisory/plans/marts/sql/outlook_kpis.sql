-- uses: regional_outlook
SELECT max(ref_year) AS latest_year, count(*) AS cma_count,
       sum(population)::BIGINT AS covered_population,
       round(median(growth::DECIMAL(30, 4)), 2)::DOUBLE
           AS median_population_change_since_baseline_pct,
       round(median(rate::DECIMAL(30, 4)), 1)::DOUBLE AS median_unemployment_rate_pct,
       round(nullif(corr(growth, rate), 'NaN'::DOUBLE), 3) AS growth_unemployment_correlation
FROM (
    SELECT ref_year, population, population_change_since_baseline_pct AS growth,
           unemployment_rate_pct AS rate
    FROM regional_outlook
)
