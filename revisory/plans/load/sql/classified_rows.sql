-- Every raw row with its typed year and value, and the first grain rule that it breaks.
SELECT *,
       CASE WHEN NOT (is_population OR is_labour) THEN 'TABLE'
            WHEN starts_with(c03, '2021S0503') IS NOT TRUE THEN 'AREA'
            WHEN if(is_labour, c05 = 'Total - Gender', c04 = 'Total - gender') IS NOT TRUE
                THEN 'GENDER'
            WHEN if(is_labour, c06 = '15 years and over', c05 = 'All ages') IS NOT TRUE THEN 'AGE'
            WHEN is_labour AND (c04 IN (
                'Population', 'Labour force', 'Employment', 'Unemployment',
                'Unemployment rate', 'Participation rate', 'Employment rate'
            )) IS NOT TRUE THEN 'METRIC'
            WHEN ref_year IS NULL THEN 'YEAR'
            WHEN if(is_labour, metric_value IS NULL, population IS NULL) THEN 'VALUE'
            ELSE 'VALID' END AS reason
FROM (
    SELECT *,
           table_id = '17-10-0148-01' AS is_population,
           table_id = '14-10-0461-01' AS is_labour,
           '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*' AS number,
           if(regexp_full_match(c01, number), try_cast(c01 AS DECIMAL(4, 0))::INT, NULL)
               AS ref_year,
           if(regexp_full_match(c12, number), try_cast(c12 AS DECIMAL(18, 0))::BIGINT, NULL)
               AS population,
           if(regexp_full_match(c13, number), try_cast(c13 AS DECIMAL(18, 3)), NULL) AS metric_value
    FROM source_rows
)
