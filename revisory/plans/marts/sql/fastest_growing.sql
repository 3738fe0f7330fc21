-- uses: growth_scatter
SELECT * EXCLUDE (province_name, population) REPLACE (position::INT AS position)
FROM growth_scatter
WHERE position <= 10
