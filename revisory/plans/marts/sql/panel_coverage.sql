-- uses: area_year_panel
SELECT count(*) AS mart_rows, count(DISTINCT cma_dguid) AS cma_count,
       min(ref_year) AS min_year, max(ref_year) AS max_year,
       coalesce(mart_rows = cma_count * (max_year - min_year + 1), false) AS is_complete
FROM area_year_panel
