-- Reference result of the append_run_log query, for checking the Spark job on DuckDB.
WITH resolved AS (
  SELECT r.*, s.id AS source_id, s.source_name IS NOT NULL AS known
  FROM (SELECT DISTINCT * FROM run_results) r
  LEFT JOIN source_settings s ON s.source_name = r.source_name),
appended AS (
  SELECT run_seq,
         (SELECT coalesce(max(id), 0) FROM run_log) + row_number() OVER (ORDER BY run_seq) AS id,
         source_id, is_success, time_use, update_count, error_count, error_desc, last_change_time,
         run_time AS update_time
  FROM resolved
  WHERE source_id IS NOT NULL AND is_success IS NOT NULL AND error_desc IS NOT NULL
    AND last_change_time IS NOT NULL)
SELECT * FROM appended
