-- uses: value_counts
SELECT table_id, column_name,
       row_number() OVER (PARTITION BY table_id, column_name ORDER BY row_count DESC, value)::INT
           AS position,
       value, row_count
FROM value_counts
QUALIFY position <= 100
