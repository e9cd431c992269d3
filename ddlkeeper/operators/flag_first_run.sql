-- Reference result of the flag_first_run query, for checking the Spark job on DuckDB.
SELECT source_name, last_success_time,
       CASE WHEN last_success_time IS NOT NULL AND date_diff('second', last_success_time, TIMESTAMP '2026-06-01 00:00:00') < 3600 THEN 0 ELSE 1 END AS is_first_run
FROM source_settings WHERE is_enabled
