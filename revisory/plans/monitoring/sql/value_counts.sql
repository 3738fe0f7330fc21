SELECT table_id, column_name, coalesce(cell, '') AS value, count(*) AS row_count
FROM source_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^c\d\d$')))
GROUP BY ALL
