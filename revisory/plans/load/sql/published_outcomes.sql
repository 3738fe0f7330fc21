-- uses: merged_versions
-- The record outcomes of a run, without its id and time.
SELECT batch_id,
       count(*) AS source_records,
       count(*) FILTER (reason = 'VALID') AS valid_records,
       (SELECT count(*) FROM merged_versions v WHERE v.batch_id = r.batch_id) AS published_records,
       count(*) FILTER (reason <> 'VALID') AS filtered_records
FROM classified_rows r SEMI JOIN published_batches USING (batch_id)
GROUP BY batch_id
