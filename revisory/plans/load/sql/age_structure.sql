-- uses: published_breakdowns
SELECT * EXCLUDE (dependants),
       sign(dependants) * sign(working_age)
           * ((2000 * abs(dependants) + abs(working_age)) // nullif(2 * abs(working_age), 0)) / 10
           AS dependency_ratio
FROM (
    SELECT cma_dguid, ref_year,
           arg_max(population, (turn, population)) FILTER (age_group = '0 to 14 years') AS young,
           arg_max(population, (turn, population)) FILTER (age_group = '15 to 64 years')
               AS working_age,
           arg_max(population, (turn, population)) FILTER (age_group = '65 years and older')
               AS seniors,
           young::HUGEINT + seniors AS dependants
    FROM published_breakdowns
    WHERE gender = 'Total - gender'
    GROUP BY cma_dguid, ref_year
)
WHERE coalesce(young, working_age, seniors) IS NOT NULL
