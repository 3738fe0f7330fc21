-- uses: area_year_panel
WITH areas AS (
    SELECT ref_year, rtrim(province_name, ' ') AS province_name, population,
           labour_force_thousands IS NOT NULL AND unemployment_thousands IS NOT NULL AS has_both,
           if(has_both, round(1000 * labour_force_thousands)::HUGEINT, NULL) AS force,
           if(has_both, round(1000 * unemployment_thousands)::HUGEINT, NULL) AS jobless
    FROM area_year_panel
)
SELECT if(grouping(province_name) = 1, 'ALL', 'PROVINCE') AS level, province_name, ref_year,
       count(*) AS cma_count, sum(population)::BIGINT AS population,
       sum(force) / 1000 AS labour_force_thousands,
       sum(jobless) / 1000 AS unemployment_thousands,
       sign(sum(jobless)) * sign(sum(force))
           * ((2000 * abs(sum(jobless)) + abs(sum(force))) // nullif(2 * abs(sum(force)), 0)) / 10
           AS unemployment_rate_pct
FROM areas
GROUP BY ref_year, ROLLUP (province_name)
