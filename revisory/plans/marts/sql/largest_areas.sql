-- uses: area_year_panel
SELECT row_number() OVER (ORDER BY population DESC, cma_dguid)::INT AS position,
       cma_dguid, cma_name, province_name, ref_year, population, COLUMNS('_pct$')
FROM area_year_panel
WHERE ref_year = (SELECT max(ref_year) FROM area_year_panel)
QUALIFY position <= 15
