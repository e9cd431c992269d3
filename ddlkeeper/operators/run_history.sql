-- Reference result of the run_history query, for checking the Spark job on DuckDB.
SELECT l.id, s.source_name, l.is_success, l.time_use, l.update_count, l.error_count, l.error_desc,
       l.update_time, l.last_change_time
FROM run_log l LEFT JOIN source_settings s ON s.id = l.source_id
