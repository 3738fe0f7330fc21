-- uses: regional_outlook
WITH points AS (
    SELECT cma_dguid, population_change_since_baseline_pct::DECIMAL(19, 3) AS x,
           unemployment_rate_pct::DECIMAL(19, 3) AS y
    FROM regional_outlook WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT cma_dguid,
       row_number() OVER (PARTITION BY cma_dguid ORDER BY squared, peer_dguid)::INT AS position,
       peer_dguid, sqrt(squared) AS distance
FROM (
    SELECT a.cma_dguid, b.cma_dguid AS peer_dguid,
           (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) AS squared
    FROM points a JOIN points b ON a.cma_dguid <> b.cma_dguid
)
QUALIFY position <= 5
