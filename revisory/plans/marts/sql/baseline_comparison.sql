-- uses: area_year_panel
-- Every panel row of the areas that have 2019, set against that year.
SELECT p.*,
       p.ref_year = (SELECT max(ref_year) FROM area_year_panel) AS is_latest_year,
       b.population::HUGEINT AS base,
       p.population - base AS gain,
       sign(gain) * sign(base) * ((20000 * abs(gain) + abs(base)) // nullif(2 * abs(base), 0)) / 100
           AS growth,
       sign(p.population) * sign(base)
           * ((2000 * abs(base + gain) + abs(base)) // nullif(2 * abs(base), 0)) / 10 AS rebased,
       round((p.unemployment_rate_pct - b.unemployment_rate_pct)::DECIMAL(20, 3), 1)::DOUBLE
           AS unemployment_change,
       round((p.participation_rate_pct - b.participation_rate_pct)::DECIMAL(20, 3), 1)::DOUBLE
           AS participation_change,
       round((p.employment_rate_pct - b.employment_rate_pct)::DECIMAL(20, 3), 1)::DOUBLE
           AS employment_change
FROM area_year_panel p JOIN area_year_panel b ON p.cma_dguid = b.cma_dguid AND b.ref_year = 2019
