-- uses: population_conform, labour_conform
SELECT 'population' AS fact, * FROM population_conform
UNION ALL BY NAME
SELECT 'labour' AS fact, * FROM labour_conform
