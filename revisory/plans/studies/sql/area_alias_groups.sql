-- uses: stored_versions
WITH RECURSIVE borne AS (
    SELECT DISTINCT cma_dguid, nullif(rtrim(cma_name, ' '), '') AS name FROM stored_versions
), reached (cma_dguid, other) AS (
    SELECT cma_dguid, cma_dguid FROM borne
    UNION
    SELECT reached.cma_dguid, b.cma_dguid
    FROM reached JOIN borne a ON a.cma_dguid = other JOIN borne b ON b.name = a.name
)
SELECT cma_dguid, min(other) AS group_dguid, count(*) AS group_size,
       (SELECT count(name) FROM borne WHERE borne.cma_dguid = reached.cma_dguid) AS name_count
FROM reached
GROUP BY cma_dguid
