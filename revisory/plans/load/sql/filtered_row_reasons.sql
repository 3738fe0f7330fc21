-- uses: classified_rows
SELECT table_id, batch_id, reason, count(*) AS row_count FROM classified_rows GROUP BY ALL
