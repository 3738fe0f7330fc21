SELECT table_id,
       row_number() OVER (PARTITION BY table_id ORDER BY row_count DESC, id_type)::INT AS position,
       id_type, row_count
FROM (SELECT table_id, coalesce(c03[5:9], '') AS id_type, count(*) AS row_count
      FROM source_rows GROUP BY ALL)
QUALIFY position <= 100
