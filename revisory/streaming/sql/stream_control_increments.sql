SELECT batch_id, count(*) AS deliveries,
       count(DISTINCT row(*COLUMNS(* EXCLUDE (source_file, source_row_number, source_loaded_at))))
           AS distinct_messages,
       min(source_loaded_at) AS first_loaded_at, max(source_loaded_at) AS last_loaded_at
FROM batch_control
GROUP BY batch_id
