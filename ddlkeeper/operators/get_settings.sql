-- Reference result of the get_settings query, for checking the Spark job on DuckDB.
SELECT source_name, source_type, connection_string, local_path, vcs_type, vcs_exe, vcs_path, poll_interval, last_update, coalesce(last_change_time, TIMESTAMP '1900-01-01 00:00:00') AS last_change_time, last_success_time,
       CASE WHEN last_success_time IS NOT NULL AND date_diff('second', last_success_time, TIMESTAMP '2026-06-01 00:00:00') < 3600 THEN 0 ELSE 1 END AS is_first_run
FROM source_settings WHERE is_enabled
