-- uses: area_year_panel
WITH later AS (
    SELECT p.cma_dguid, p.ref_year, p.employment_rate_pct AS rate, b.employment_rate_pct AS base
    FROM area_year_panel p JOIN area_year_panel b ON p.cma_dguid = b.cma_dguid AND b.ref_year = 2019
    WHERE p.ref_year > 2019 AND rate IS NOT NULL AND base IS NOT NULL
), troughs AS (
    SELECT cma_dguid, first(ref_year ORDER BY rate, ref_year) AS trough_year, min(rate) AS trough
    FROM later GROUP BY ALL
), traced AS (
    SELECT cma_dguid, base, trough_year, trough,
           min(ref_year) FILTER (ref_year > trough_year AND rate >= base) AS regained,
           count(*) FILTER (rate < base)::INT AS years_below
    FROM later JOIN troughs USING (cma_dguid) GROUP BY ALL
)
SELECT cma_dguid, base AS baseline_rate_pct, trough_year, trough AS trough_rate_pct,
       CASE WHEN trough >= base THEN 'NO_DECLINE' WHEN regained IS NOT NULL THEN 'RECOVERED'
            ELSE 'NOT_RECOVERED' END AS status,
       if(status = 'RECOVERED', regained, NULL) AS recovery_year, years_below
FROM traced
