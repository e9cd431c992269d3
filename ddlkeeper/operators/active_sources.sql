-- Reference result of the active_sources query, for checking the Spark job on DuckDB.
SELECT source_name, source_type, connection_string, local_path, vcs_type, vcs_exe, vcs_path, poll_interval, last_update, coalesce(last_change_time, TIMESTAMP '1900-01-01 00:00:00') AS last_change_time, last_success_time
FROM source_settings WHERE is_enabled
