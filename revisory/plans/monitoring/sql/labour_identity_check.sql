-- uses: area_year_panel
WITH exact AS (
    SELECT cma_dguid, ref_year, COLUMNS('_(thousands|rate_pct)$')::DECIMAL(19, 3)
    FROM area_year_panel
), rules AS (
    SELECT cma_dguid, ref_year, 'LABOUR_FORCE' AS rule_name, labour_force_thousands AS reported,
           employment_thousands + unemployment_thousands AS implied
    FROM exact
    UNION ALL
    SELECT cma_dguid, ref_year, 'EMPLOYMENT_RATE', employment_rate_pct,
           participation_rate_pct * (100 - unemployment_rate_pct) * 0.01
    FROM exact
)
SELECT * REPLACE (reported::DOUBLE AS reported, implied::DOUBLE AS implied)
FROM rules
WHERE abs(rules.reported - rules.implied) > 0.15
