-- uses: classified_rows
SELECT batch_id,
       count(*) AS actual_record_count,
       count(DISTINCT (source_file, source_row_number)) AS distinct_source_rows,
       count(*) FILTER (reason = 'VALID') AS valid_record_count,
       count(DISTINCT (c03, ref_year, if(is_labour, c04, ''))) FILTER (reason = 'VALID')
           AS distinct_business_keys,
       count(*) FILTER (reason = 'VALID' AND (c02 IS NULL OR if(is_labour, c07, c06) IS NULL))
           AS incomplete_records
FROM classified_rows
GROUP BY batch_id
