SELECT 'population' AS fact, * FROM population_history
UNION ALL BY NAME
SELECT 'labour' AS fact, * FROM labour_history
