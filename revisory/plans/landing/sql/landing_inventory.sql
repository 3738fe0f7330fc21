SELECT table_id, batch_id,
       CASE WHEN missing = [] THEN 'READY'
            WHEN list_contains(missing, '_READY.csv') THEN 'HALF_LANDED'
            ELSE 'BROKEN' END AS state,
       coalesce(array_to_string(missing, ','), '') AS missing_files,
       file_count, total_bytes, last_written_at
FROM (
    SELECT *, list_filter(['source.zip', 'data.csv', 'manifest.json', '_READY.csv'],
                          lambda name: NOT list_contains(names, name)) AS missing
    FROM (
        SELECT split_part(path, '/', 2) AS table_id,
               substring(split_part(path, '/', 3), 10) AS batch_id,
               list(split_part(path, '/', 4)) AS names,
               count(*) AS file_count,
               sum(octet_length(content))::BIGINT AS total_bytes,
               max(written_at) AS last_written_at
        FROM landing_objects
        WHERE regexp_full_match(path, 'releases/[^/]+/batch_id=[^/]+/[^/]+')
        GROUP BY ALL
    )
)
