SELECT batch_id, COLUMNS('_records$'),
       source_records - valid_records - filtered_records = 0 AS reconciles, recorded_at
FROM outcome_log
