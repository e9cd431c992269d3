-- Reference result of the apply_run_results query, for checking the Spark job on DuckDB.
WITH runs AS (SELECT DISTINCT * FROM run_results),
last_run AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_name ORDER BY run_seq DESC) AS rn
                 FROM runs) WHERE rn = 1),
last_ok AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_name ORDER BY run_seq DESC) AS rn
                 FROM runs WHERE is_success) WHERE rn = 1),
applied AS (
  SELECT s.source_name, s.id, s.source_type, s.connection_string, s.local_path, s.vcs_type,
         s.vcs_exe, s.vcs_path, s.poll_interval, s.is_enabled,
         CASE WHEN l.run_seq IS NULL THEN s.last_update ELSE l.run_time END AS last_update,
         CASE WHEN k.run_seq IS NULL THEN s.last_change_time ELSE k.last_change_time END
           AS last_change_time,
         CASE WHEN k.run_seq IS NULL THEN s.last_success_time ELSE k.run_time END AS last_success_time,
         CASE WHEN l.run_seq IS NULL THEN s.is_last_success ELSE l.is_success END AS is_last_success
  FROM source_settings s
  LEFT JOIN last_run l ON l.source_name = s.source_name
  LEFT JOIN last_ok k ON k.source_name = s.source_name)
SELECT * FROM applied
