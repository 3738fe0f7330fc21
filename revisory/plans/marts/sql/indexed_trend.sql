-- uses: largest_areas, baseline_comparison
SELECT ref_year, cma_dguid, rtrim(cma_name, ' ') AS cma_name,
       rebased AS population_index_baseline_eq_100
FROM baseline_comparison
WHERE ref_year >= 2019 AND cma_dguid IN (SELECT cma_dguid FROM largest_areas WHERE position <= 6)
