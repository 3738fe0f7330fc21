-- uses: area_year_panel
WITH labelled AS (
    SELECT cma_dguid, ref_year, population,
           population_yoy_pct::DECIMAL(30, 4) AS growth,
           unemployment_rate_pct::DECIMAL(30, 4) AS rate,
           if(growth IS NULL OR rate IS NULL, 'LOWER_GROWTH_HIGHER',
              if(growth >= median(growth) OVER (PARTITION BY ref_year), 'HIGHER', 'LOWER')
              || '_GROWTH_'
              || if(rate <= median(rate) OVER (PARTITION BY ref_year), 'LOWER', 'HIGHER')
           ) || '_UNEMPLOYMENT' AS quadrant
    FROM area_year_panel
)
SELECT later.ref_year, earlier.quadrant AS from_quadrant, later.quadrant AS to_quadrant,
       count(*) AS cma_count, sum(later.population)::BIGINT AS population
FROM labelled later
JOIN labelled earlier
    ON later.cma_dguid = earlier.cma_dguid AND later.ref_year = earlier.ref_year + 1
GROUP BY ALL
