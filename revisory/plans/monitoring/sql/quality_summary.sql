SELECT batch_id, count(*) AS check_count, count(*) FILTER (passed) AS passed_check_count,
       count(*) FILTER (severity = 'ERROR' AND NOT passed) AS failed_error_count,
       max(checked_at) AS last_checked_at
FROM quality_log
GROUP BY ALL
