-- uses: current_facts
SELECT cma_dguid, cma_dguid[-3:] AS cma_code, max(COLUMNS(['cma_name', 'province_name']))
FROM current_facts
GROUP BY cma_dguid
